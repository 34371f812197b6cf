WITH operations AS (
    SELECT * REPLACE (key_plate AS licenseplate, key_timestamp AS iottimestamp, NULL AS speed)
    FROM change_records WHERE event_name = 'REMOVE'
    UNION ALL BY NAME
    SELECT * FROM change_records WHERE event_name IS DISTINCT FROM 'REMOVE' AND status = 'ok'
),
deciding AS (
    SELECT *, CASE WHEN regexp_full_match(iottimestamp,
                                          '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
                    AND iottimestamp >= '0001'
                   THEN try_cast(iottimestamp AS TIMESTAMP)
              END AS clocked_at
    FROM operations
    WHERE regexp_full_match(sequence_number, '\d{1,38}')
    QUALIFY row_number() OVER (
        PARTITION BY licenseplate, iottimestamp
        ORDER BY lpad(sequence_number, 38, '0') DESC, envelope_id DESC, pos DESC
    ) = 1
),
missed AS (
    SELECT * FROM deciding
    ANTI JOIN stored_violations USING (licenseplate, iottimestamp)
    ANTI JOIN valid_alerts USING (licenseplate, iottimestamp)
    WHERE speed > 75
),
owned AS (
    SELECT m.*, CASE WHEN e.change_id IS NULL THEN [d.first_name, d.last_name, d.myphone]
                     WHEN e.change_kind = 'set' THEN [e.first_name, e.last_name, e.myphone]
                END AS driver
    FROM missed m
    LEFT JOIN first_drivers d ON m.licenseplate = d.licenseplate
    LEFT JOIN edits e ON m.licenseplate = e.licenseplate AND e.changed_at <= m.clocked_at
    QUALIFY row_number() OVER (
        PARTITION BY m.licenseplate, m.iottimestamp ORDER BY e.changed_at DESC, e.change_id DESC
    ) = 1
)
SELECT licenseplate, iottimestamp,
       to_json({iottimestamp: iottimestamp, licensePlate: licenseplate, longitude: longitude,
                latitude: latitude, city: city, state: state, speed: speed,
                first_name: driver[1], last_name: driver[2], myphone: driver[3]})::VARCHAR AS alert
FROM owned
WHERE list_count(driver) = 3
