SELECT *,
       CASE WHEN regexp_full_match(raw_speed, '[\x00-\x20\x7f]*[+-]?(\d+|\d*\.\d*)[\x00-\x20\x7f]*')
            THEN try_cast(regexp_extract(raw_speed, '-') || '0'
                          || regexp_extract(raw_speed, '^[^\d.]*(\d*)', 1) AS INTEGER)
       END AS speed,
       CASE WHEN regexp_full_match(iottimestamp,
                                   '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
             AND iottimestamp >= '0001'
            THEN try_cast(iottimestamp AS TIMESTAMP)
       END AS clocked_at,
       coalesce(regexp_full_match(longitude, '-?\d{1,3}(\.\d{1,15})?')
                AND regexp_full_match(latitude, '-?\d{1,3}(\.\d{1,15})?')
                AND abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0), false) AS has_position
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           try_cast(longitude AS DECIMAL(28, 15)) AS x,
           try_cast(latitude AS DECIMAL(28, 15)) AS y
    FROM wire_readings
)
