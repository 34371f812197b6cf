WITH cut AS (
    SELECT object_id, delivered_at,
           list_filter(
               [rtrim(CASE WHEN n = 1 THEN part ELSE '{"iottimestamp":"' || part END, chr(10))
                FOR part, n IN string_split(body, '{"iottimestamp":"')],
               lambda piece: piece <> ''
           ) AS pieces
    FROM archive_objects
),
unpacked AS (
    SELECT object_id, delivered_at, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos,
           unnest(pieces) AS piece
    FROM cut
),
matched AS (
    SELECT *, regexp_extract(
        piece,
        '(?s)^\{"iottimestamp":"(.*?)","licensePlate":"(.*?)","longitude":"(.*?)",'
        || '"latitude":"(.*?)","city":"(.*?)","state":"(.*?)","speed":(-?\d+)\}$',
        ['iottimestamp', 'licenseplate', 'longitude', 'latitude', 'city', 'state', 'raw_speed']
    ) AS found, try_cast(found['raw_speed'] AS INTEGER) AS speed
    FROM unpacked
)
SELECT object_id, delivered_at, pos, piece, speed,
       unnest(CASE WHEN speed IS NOT NULL THEN found END)
FROM matched
