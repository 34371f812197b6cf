WITH marked AS (
    SELECT *, clocked_at > lag(clocked_at) OVER (PARTITION BY licenseplate ORDER BY clocked_at)
                           + INTERVAL 30 MINUTE AS after_gap
    FROM passes
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY licenseplate ORDER BY clocked_at)
                  AS trip
    FROM marked
)
SELECT licenseplate, min(clocked_at) AS trip_start, max(clocked_at) AS trip_end, count(*) AS passes,
       count(*) FILTER (speed > 75) AS violations, count(DISTINCT client_id) AS devices,
       max(speed) AS max_speed
FROM numbered
GROUP BY licenseplate, trip
