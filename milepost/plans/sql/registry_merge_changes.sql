SELECT first_name, last_name, licenseplate, myphone, change_id
FROM last_edits
WHERE change_kind = 'set'
UNION ALL
SELECT first_name, last_name, licenseplate, myphone, NULL
FROM driver_registry
ANTI JOIN edits USING (licenseplate)
