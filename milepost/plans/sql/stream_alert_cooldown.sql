WITH RECURSIVE due AS (
    SELECT message_id, licenseplate, arrived_at, speed,
           row_number() OVER (PARTITION BY licenseplate ORDER BY arrived_at, message_id) AS n
    FROM violations
    WHERE licenseplate IN (SELECT licenseplate FROM first_drivers)
),
successors AS MATERIALIZED (
    SELECT a.licenseplate, a.n, b.n AS next_n
    FROM due a
    ASOF JOIN (SELECT licenseplate, arrived_at, min(n) AS n FROM due GROUP BY ALL) b
        ON a.licenseplate = b.licenseplate AND a.arrived_at + INTERVAL 10 MINUTE <= b.arrived_at
),
sent AS (
    SELECT licenseplate, n, 0::BIGINT AS suppressed_before FROM due WHERE n = 1
    UNION ALL
    SELECT licenseplate, next_n, next_n - n - 1 FROM sent JOIN successors USING (licenseplate, n)
)
SELECT message_id, licenseplate, arrived_at, speed, suppressed_before
FROM sent
JOIN due USING (licenseplate, n)
