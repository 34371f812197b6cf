SELECT nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(licenseplate, '') AS licenseplate, nullif(email, '') AS email,
       nullif(address, '') AS address, nullif(phonenumber, '') AS phonenumber,
       longitude, latitude, nullif(city, '') AS city, nullif(state, '') AS state, speed
FROM master_records
