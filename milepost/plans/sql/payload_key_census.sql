SELECT member.key AS json_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
            ELSE 'number'
       END AS json_type,
       count(*) AS messages, count(DISTINCT client_id) AS devices,
       make_timestamp(epoch_us(min(arrived_at))) AS first_arrival,
       make_timestamp(epoch_us(max(arrived_at))) AS last_arrival,
       json_type = 'string' AND json_key IN (
           'iottimestamp', 'licensePlate', 'longitude', 'latitude', 'city', 'state', 'speed'
       ) AS expected
FROM payload_objects, json_each(document) AS member
GROUP BY json_key, json_type
