WITH compared AS (
    SELECT s.*, CASE
        WHEN NOT coalesce(s.clocked_at < TIMESTAMP '2024-02-05', false) THEN 'kept'
        WHEN (s.longitude || s.latitude || s.city || s.state || s.speed) IS NULL THEN 'held'
        WHEN a.speed IS NOT NULL THEN 'dropped'
        ELSE 'moved'
    END AS action
    FROM stored_rows s
    LEFT JOIN latest_archived a
        USING (iottimestamp, licenseplate, longitude, latitude, city, state, speed)
)
SELECT licenseplate, iottimestamp, action, action IN ('kept', 'held') AS in_table,
       CASE WHEN action = 'moved' THEN to_json({
           iottimestamp: iottimestamp, licensePlate: licenseplate, longitude: longitude,
           latitude: latitude, city: city, state: state, speed: speed})::VARCHAR
       END AS line
FROM compared
