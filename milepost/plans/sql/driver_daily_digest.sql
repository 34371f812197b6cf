SELECT '+1' || myphone AS endpoint, clocked_at::DATE AS day, count(*) AS violations,
       list_sort(list(DISTINCT licenseplate)) AS plates, max(speed) AS worst_speed,
       first(licenseplate ORDER BY speed DESC NULLS LAST, clocked_at, licenseplate) AS worst_plate,
       first(clocked_at ORDER BY speed DESC NULLS LAST, clocked_at) AS worst_time
FROM stored_rows
JOIN first_drivers USING (licenseplate)
WHERE clocked_at IS NOT NULL AND myphone IS NOT NULL
GROUP BY endpoint, day
