SELECT message_id, licenseplate, iottimestamp AS raw_timestamp, raw_speed,
       clocked_at AS reading_time, speed
FROM readings
