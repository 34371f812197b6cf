SELECT message_id, iottimestamp, licenseplate, longitude, latitude, city, state, speed,
       first_name, last_name, myphone
FROM violations
JOIN driver_registry USING (licenseplate)
