SELECT message_id, licenseplate, speed, '+1' || myphone AS endpoint,
       'To ' || first_name || ' ' || last_name || ', ' || chr(10)
       || ' Your vehicle with licenseplate ' || licenseplate
       || ' was clocked with speed above the permissible limit at ' || city || ',' || state
       || chr(10) || ' Clocked speed ' || speed || ' ' || chr(10)
       || ' Geo location ' || longitude || ', ' || latitude || ' ' || chr(10)
       || ' Time ' || iottimestamp || '.' AS message
FROM violations
JOIN first_drivers USING (licenseplate)
WHERE endpoint IS NOT NULL AND message IS NOT NULL
