SELECT 'registry' AS target, first_name, last_name, licenseplate, phonenumber AS myphone
FROM master_records
UNION ALL BY NAME
SELECT 'sightings' AS target, nullif(licenseplate, '') AS licenseplate,
       longitude::VARCHAR AS longitude, latitude::VARCHAR AS latitude,
       nullif(city, '') AS city, nullif(state, '') AS state, speed::VARCHAR AS speed
FROM master_records
