WITH listed AS (
    SELECT envelope_id, make_timestamp(epoch_us(received_at)) AS received_at,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.Records[*]') AS records
    FROM alert_envelopes
),
unpacked AS (
    SELECT envelope_id, received_at, (generate_subscripts(records, 1) - 1)::INTEGER AS pos,
           unnest(records) ->> '$.kinesis.data' AS data
    FROM listed
),
decoded AS (
    SELECT *, try(decode(from_base64(regexp_replace(data, '[\r\n]', '', 'g')))) AS content,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END
               AS document
    FROM unpacked
)
SELECT envelope_id, pos, received_at,
       document ->> 'iottimestamp' AS iottimestamp,
       document ->> 'licensePlate' AS licenseplate,
       document ->> 'longitude' AS longitude,
       document ->> 'latitude' AS latitude,
       document ->> 'city' AS city,
       document ->> 'state' AS state,
       document ->> 'speed' AS speed,
       document ->> 'first_name' AS first_name,
       document ->> 'last_name' AS last_name,
       document ->> 'myphone' AS myphone,
       CASE WHEN document IS NULL THEN NULL
            WHEN iottimestamp IS NULL THEN 'iottimestamp'
            WHEN first_name IS NULL THEN 'first_name'
            WHEN last_name IS NULL THEN 'last_name'
            WHEN licenseplate IS NULL THEN 'licensePlate'
            WHEN longitude IS NULL THEN 'longitude'
            WHEN latitude IS NULL THEN 'latitude'
            WHEN city IS NULL THEN 'city'
            WHEN state IS NULL THEN 'state'
            WHEN speed IS NULL THEN 'speed'
            WHEN myphone IS NULL THEN 'myphone'
       END AS missing_field,
       CASE WHEN data IS NULL THEN 'no_data'
            WHEN document IS NULL THEN 'unreadable'
            WHEN missing_field IS NOT NULL THEN 'missing_field'
            ELSE 'ok'
       END AS status
FROM decoded
