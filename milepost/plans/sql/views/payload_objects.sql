-- Each message with its payload as `document`, which is null unless that is a JSON object.
WITH damaged AS MATERIALIZED (
    -- In hexadecimal: a UTF-8 character or the longest start of one, else a single byte.
    SELECT message_id, regexp_extract_all(
        hex(payload),
        '(?:C[2-9A-F]|D.|E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'
    ) AS units
    FROM reading_messages
    WHERE try(decode(payload)) IS NULL
),
repaired AS (
    SELECT message_id,
           string_agg(coalesce(try(decode(unhex(unit))), chr(65533)), '' ORDER BY n) AS content
    FROM (SELECT message_id, unnest(units) AS unit, generate_subscripts(units, 1) AS n FROM damaged)
    GROUP BY message_id
),
decoded AS (
    SELECT * REPLACE (coalesce(content, try(decode(payload))) AS content)
    FROM reading_messages
    LEFT JOIN repaired USING (message_id)
)
SELECT * EXCLUDE (content),
       CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END
           AS document
FROM decoded
