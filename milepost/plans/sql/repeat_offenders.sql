WITH loads AS (
    SELECT licenseplate, clocked_at, count(*) OVER (
        PARTITION BY licenseplate ORDER BY clocked_at
        RANGE BETWEEN INTERVAL 168 HOUR - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW
    ) AS recent
    FROM stored_rows
    WHERE clocked_at IS NOT NULL
)
SELECT licenseplate, count(*) AS violations, max(recent) AS peak_load,
       first(clocked_at ORDER BY recent DESC, clocked_at) AS peak_at,
       min(clocked_at) FILTER (recent >= 5) AS flagged_at
FROM loads
GROUP BY licenseplate
HAVING max(recent) >= 5
