WITH sequenced AS (
    SELECT * FROM change_records WHERE regexp_full_match(sequence_number, '\d{1,38}')
),
versions AS (
    SELECT * REPLACE (key_plate AS licenseplate, key_timestamp AS iottimestamp)
    FROM sequenced
    WHERE event_name = 'REMOVE' AND key_plate IS NOT NULL AND key_timestamp IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM sequenced WHERE event_name IS DISTINCT FROM 'REMOVE' AND status = 'ok'
    UNION ALL BY NAME
    SELECT * FROM stored_violations
)
SELECT iottimestamp, licenseplate, longitude, latitude, city, state, speed
FROM versions
QUALIFY event_name IS DISTINCT FROM 'REMOVE' AND row_number() OVER (
    PARTITION BY licenseplate, iottimestamp
    ORDER BY lpad(sequence_number, 38, '0') DESC NULLS LAST, envelope_id DESC, pos DESC
) = 1
