SELECT object_id, pos, CASE WHEN speed IS NULL THEN 'damaged' ELSE 'ok' END AS status,
       iottimestamp, licenseplate, longitude, latitude, city, state, speed,
       CASE WHEN speed IS NULL THEN piece END AS damaged_text
FROM archive_pieces
