SELECT iottimestamp, licenseplate, longitude, latitude, city, state, speed,
       count(*) OVER (PARTITION BY licenseplate, iottimestamp) AS n_records
FROM archive_pieces
WHERE speed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY licenseplate, iottimestamp ORDER BY delivered_at DESC, object_id DESC, pos DESC
) = 1
