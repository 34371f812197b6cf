SELECT *
FROM first_drivers
JOIN (
    SELECT licenseplate, count(*) AS n_rows,
           count(DISTINCT [first_name, last_name, myphone]) AS n_drivers
    FROM driver_registry
    GROUP BY licenseplate
) USING (licenseplate)
