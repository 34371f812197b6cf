WITH plates AS (
    SELECT state, date_trunc('week', clocked_at)::DATE AS week, licenseplate,
           max(speed) AS max_speed, count(*) AS violations
    FROM stored_rows
    WHERE clocked_at IS NOT NULL AND speed IS NOT NULL
    GROUP BY ALL
)
SELECT state, week,
       (row_number() OVER (
           PARTITION BY state, week ORDER BY max_speed DESC, violations DESC, licenseplate
       ))::INTEGER AS place,
       licenseplate, max_speed, violations, first_name, last_name
FROM plates
LEFT JOIN first_drivers USING (licenseplate)
QUALIFY place <= 10
