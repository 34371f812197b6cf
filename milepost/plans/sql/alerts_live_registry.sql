WITH edited AS (
    SELECT v.message_id, v.licenseplate, v.speed,
           e.first_name, e.last_name, e.myphone, e.change_id, e.change_kind
    FROM violations v
    LEFT JOIN edits e ON v.licenseplate = e.licenseplate AND e.changed_at <= v.arrived_at
    QUALIFY row_number() OVER (
        PARTITION BY v.message_id ORDER BY e.changed_at DESC, e.change_id DESC
    ) = 1
)
SELECT * EXCLUDE (change_kind) FROM edited WHERE change_kind = 'set'
UNION ALL
SELECT message_id, licenseplate, speed, d.first_name, d.last_name, d.myphone, change_id
FROM edited
JOIN first_drivers d USING (licenseplate)
WHERE change_id IS NULL
