WITH published AS (
    SELECT endpoint, received_at, row_number() OVER (ORDER BY received_at, envelope_id, pos) AS n
    FROM valid_alerts
    WHERE regexp_full_match(myphone, '\d{10}')
)
SELECT endpoint, min(received_at) AS subscribed_at, count(*) AS own_messages,
       (SELECT count(*) FROM published) - min(n) + 1 - count(*) AS foreign_messages
FROM published
GROUP BY endpoint
