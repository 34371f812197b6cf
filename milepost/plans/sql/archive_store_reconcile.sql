WITH compared AS (
    SELECT coalesce(s.iottimestamp, a.iottimestamp) AS stamp,
           s.licenseplate IS NOT NULL AS in_store,
           a.licenseplate IS NOT NULL AS in_archive,
           coalesce(s.longitude = a.longitude AND s.latitude = a.latitude AND s.city = a.city
                    AND s.state = a.state AND s.speed = a.speed, false) AS same
    FROM stored_violations s
    FULL JOIN latest_archived a
        ON s.licenseplate = a.licenseplate AND s.iottimestamp = a.iottimestamp
)
SELECT CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
             AND stamp >= '0001'
            THEN try_cast(stamp AS TIMESTAMP)::DATE
       END AS day,
       count(*) FILTER (same) AS n_equal,
       count(*) FILTER (in_store AND in_archive AND NOT same) AS n_different,
       count(*) FILTER (NOT in_archive) AS n_store_only,
       count(*) FILTER (NOT in_store) AS n_archive_only
FROM compared
GROUP BY day
