SELECT first_name, last_name, licenseplate, myphone
FROM driver_registry
WHERE licenseplate IN ('NOPLATE', 'ZIP''N', 'x'' OR ''1''=''1')
