WITH listed AS (
    SELECT envelope_id, make_timestamp(epoch_us(received_at)) AS received_at,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.Records[*]') AS records
    FROM change_envelopes
),
unpacked AS (
    SELECT envelope_id, received_at, (generate_subscripts(records, 1) - 1)::INTEGER AS pos,
           unnest(records) AS record
    FROM listed
)
SELECT envelope_id, pos, received_at,
       record ->> 'eventName' AS event_name,
       record ->> 'dynamodb' AS change,
       change ->> 'SequenceNumber' AS sequence_number,
       change ->> '$.Keys.licensePlate.S' AS key_plate,
       change ->> '$.Keys.iottimestamp.S' AS key_timestamp,
       change ->> 'NewImage' AS image,
       image ->> '$.iottimestamp.S' AS iottimestamp,
       image ->> '$.licensePlate.S' AS licenseplate,
       image ->> '$.longitude.S' AS longitude,
       image ->> '$.latitude.S' AS latitude,
       image ->> '$.city.S' AS city,
       image ->> '$.state.S' AS state,
       image ->> '$.speed.N' AS raw_speed,
       CASE WHEN regexp_full_match(raw_speed, '-?\d+') THEN try_cast(raw_speed AS INTEGER) END
           AS speed,
       CASE WHEN image IS NULL THEN 'no_image'
            WHEN (iottimestamp || licenseplate || longitude || latitude || city || state
                  || raw_speed) IS NULL THEN 'missing_attribute'
            WHEN speed IS NULL THEN 'bad_speed'
            ELSE 'ok'
       END AS status
FROM unpacked
