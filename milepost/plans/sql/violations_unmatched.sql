SELECT message_id, iottimestamp, licenseplate, longitude, latitude, city, state, speed,
       CASE WHEN licenseplate IS NULL THEN 'no_plate' ELSE 'unknown_plate' END AS reason
FROM violations
ANTI JOIN driver_registry USING (licenseplate)
