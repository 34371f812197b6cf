SELECT envelope_id, pos, status, missing_field, iottimestamp, licenseplate, longitude, latitude,
       city, state, speed, first_name, last_name, myphone
FROM alert_records
