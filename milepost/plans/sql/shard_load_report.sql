WITH batches AS (
    SELECT shard_id, time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(arrived_at))) AS start,
           count(*) AS size, coalesce(sum(octet_length(payload)), 0) AS bytes
    FROM reading_messages
    GROUP BY ALL
)
SELECT shard_id, start::DATE AS day, sum(size)::BIGINT AS messages,
       sum(bytes)::BIGINT AS payload_bytes,
       sum(size) / sum(sum(size)) OVER (PARTITION BY day) AS day_share,
       max(size) AS peak_messages, first(start ORDER BY size DESC, start) AS peak_start
FROM batches
GROUP BY shard_id, day
