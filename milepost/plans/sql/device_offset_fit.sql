WITH RECURSIVE measured AS MATERIALIZED (
    SELECT client_id, licenseplate, speed FROM passes WHERE speed BETWEEN 1 AND 200
),
fitted AS (
    SELECT DISTINCT 0 AS sweep, client_id, 0::DOUBLE AS speed_offset FROM measured
    UNION ALL
    SELECT sweep + 1, client_id, avg(speed - plate_level)
    FROM (
        SELECT *, avg(speed - speed_offset) OVER (PARTITION BY licenseplate) AS plate_level
        FROM fitted
        JOIN measured USING (client_id)
        WHERE sweep < 10
    )
    GROUP BY sweep, client_id
)
SELECT client_id, count(*) AS passes, avg(speed) AS mean_speed, speed_offset
FROM measured
JOIN fitted USING (client_id)
WHERE sweep = 10
GROUP BY client_id, speed_offset
