WITH letters AS (
    SELECT message_id, coalesce('[' || document || ']', try(decode(payload))) AS listed
    FROM payload_objects
    SEMI JOIN (SELECT * FROM readings WHERE licenseplate IS NULL OR speed IS NULL)
        USING (message_id)
),
elements AS (
    SELECT message_id, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS item
    FROM (SELECT *, json_extract(CASE WHEN json_valid(listed) THEN listed END, '$[*]') AS items
          FROM letters)
),
members AS (
    SELECT message_id, pos, item, unnest(json_keys(item)) AS key
    FROM elements WHERE json_type(item) = 'OBJECT'
),
chosen AS (
    SELECT message_id, pos, field, item ->> key AS value
    FROM members
    JOIN unnest(['iottimestamp', 'licensePlate', 'longitude', 'latitude', 'city', 'state', 'speed'])
        AS wanted(field) ON lower(key) = lower(field) AND strlen(key) = strlen(field)
    QUALIFY row_number() OVER (PARTITION BY message_id, pos, field ORDER BY key <> field, key) = 1
),
mended AS (
    SELECT message_id, pos, map(list(field), list(value)) AS fields,
           regexp_replace(max(value) FILTER (field = 'speed'), '[mM][pP][hH]$', '') AS raw_speed
    FROM chosen GROUP BY message_id, pos
)
SELECT message_id, pos, fields['iottimestamp'] AS iottimestamp,
       fields['licensePlate'] AS licenseplate, fields['longitude'] AS longitude,
       fields['latitude'] AS latitude, fields['city'] AS city, fields['state'] AS state,
       CASE WHEN regexp_full_match(raw_speed, '[\x00-\x20\x7f]*\+?\d+(\.\d*)?[\x00-\x20\x7f]*')
            THEN try_cast(regexp_extract(raw_speed, '\d+') AS INTEGER)
       END AS speed
FROM mended
WHERE licenseplate IS NOT NULL AND speed > 75
