SELECT iottimestamp, licenseplate, longitude, latitude, city, state, speed
FROM (SELECT * FROM violations UNION ALL BY NAME SELECT * FROM stored_violations)
QUALIFY licenseplate IS NULL OR iottimestamp IS NULL OR row_number() OVER (
    PARTITION BY licenseplate, iottimestamp ORDER BY arrived_at DESC NULLS LAST, message_id DESC
) = 1
