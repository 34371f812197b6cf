WITH phones AS (
    SELECT myphone, count(DISTINCT licenseplate) AS plates,
           regexp_replace(regexp_extract(myphone, '^[^xX]*'), '[^0-9]', '', 'g') AS digits,
           CASE WHEN len(digits) = 13 AND digits LIKE '001%' THEN digits[4:]
                WHEN len(digits) = 11 AND digits LIKE '1%' THEN digits[2:]
                ELSE digits
           END AS dialled
    FROM driver_registry
    WHERE myphone IS NOT NULL
    GROUP BY myphone
)
SELECT myphone,
       CASE WHEN len(dialled) = 10 AND dialled >= '2' THEN '+1' || dialled END AS endpoint,
       CASE WHEN endpoint IS NULL THEN 'invalid'
            WHEN endpoint = '+1' || myphone THEN 'ok'
            ELSE 'repaired'
       END AS status,
       plates
FROM phones
