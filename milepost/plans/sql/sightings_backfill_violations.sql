WITH measured AS (
    SELECT * REPLACE (try_cast(regexp_extract(
        speed, '^[\x00-\x20\x7f]*\+?(\d+)(\.\d*)?[\x00-\x20\x7f]*$', 1
    ) AS INTEGER) AS speed)
    FROM sightings
)
SELECT file_id, line_no, seen_at, seen_at::DATE AS day, s.licenseplate, longitude, latitude, city,
       state, speed, d.licenseplate IS NOT NULL AS matched, first_name, last_name, myphone
FROM measured s
LEFT JOIN first_drivers d ON s.licenseplate = d.licenseplate
WHERE seen_at IS NOT NULL AND speed > 75
