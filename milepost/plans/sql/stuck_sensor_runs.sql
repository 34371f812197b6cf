WITH reports AS (
    SELECT DISTINCT client_id, clocked_at, speed
    FROM readings
    WHERE clocked_at IS NOT NULL AND speed IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY clocked_at, speed)
              - row_number() OVER (PARTITION BY client_id, speed ORDER BY clocked_at) AS run
    FROM reports
)
SELECT client_id, min(clocked_at) AS run_start, max(clocked_at) AS run_end, speed,
       count(*) AS run_length
FROM numbered
GROUP BY client_id, speed, run
HAVING count(*) >= 6
