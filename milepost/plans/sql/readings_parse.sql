SELECT message_id, shard_id, iottimestamp, licenseplate, longitude, latitude, city, state, speed
FROM readings
