SELECT message_id, iottimestamp, licenseplate, longitude, latitude, city, state, speed
FROM violations
