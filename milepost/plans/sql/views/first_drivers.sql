SELECT licenseplate, first_name, last_name, myphone
FROM driver_registry
WHERE licenseplate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY licenseplate
    ORDER BY last_name NULLS LAST, first_name NULLS LAST, myphone NULLS LAST
) = 1
