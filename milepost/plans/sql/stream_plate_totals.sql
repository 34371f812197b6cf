WITH totals AS (
    SELECT licenseplate, count(*) AS readings, count(*) FILTER (speed > 75) AS violations,
           max(speed) AS max_speed
    FROM readings
    WHERE licenseplate IS NOT NULL
    GROUP BY licenseplate
),
latest AS (
    SELECT licenseplate, clocked_at AS last_time, city AS last_city, state AS last_state
    FROM readings
    WHERE clocked_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY licenseplate ORDER BY clocked_at DESC, arrived_at DESC, message_id DESC
    ) = 1
)
SELECT * FROM totals LEFT JOIN latest USING (licenseplate)
