SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start,
       (row_number() OVER (PARTITION BY batch_start ORDER BY arrived_at, message_id))::INTEGER
           AS row_no,
       count(*) OVER (PARTITION BY batch_start) AS batch_violations,
       message_id, licenseplate, speed, first_name, last_name, myphone
FROM violations
LEFT JOIN first_drivers USING (licenseplate)
QUALIFY row_no <= 20
