SELECT *,
       CASE WHEN regexp_full_match(iottimestamp,
                                   '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
             AND iottimestamp >= '0001'
            THEN try_cast(iottimestamp AS TIMESTAMP)::DATE
       END AS day
FROM latest_archived
