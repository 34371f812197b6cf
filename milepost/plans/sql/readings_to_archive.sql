WITH writes AS (
    SELECT message_id,
           {iottimestamp: iottimestamp, licensePlate: licenseplate, longitude: longitude,
            latitude: latitude, city: city, state: state, speed: speed} AS image,
           lag(image) OVER (
               PARTITION BY licenseplate, iottimestamp ORDER BY arrived_at NULLS FIRST, message_id
           ) AS replaced,
           (longitude || latitude || city || state) IS NOT NULL AS complete
    FROM (SELECT * FROM violations UNION ALL BY NAME SELECT * FROM stored_violations)
    WHERE licenseplate IS NOT NULL AND iottimestamp IS NOT NULL
)
SELECT message_id, CASE WHEN replaced IS NULL THEN 'INSERT' ELSE 'MODIFY' END AS event_name,
       replaced.speed AS old_speed, CASE WHEN complete THEN to_json(image)::VARCHAR END AS line
FROM writes
WHERE message_id IS NOT NULL AND image IS DISTINCT FROM replaced
