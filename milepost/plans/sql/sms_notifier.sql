SELECT envelope_id, pos, endpoint,
       'To ' || first_name || ' ' || last_name || ', ' || chr(10)
       || ' Your vehicle with licenseplate ' || licenseplate
       || ' was clocked with speed above the permissible limit at ' || city || ',' || state
       || chr(10) || ' Clocked speed ' || speed || ' ' || chr(10)
       || ' Geo location ' || longitude || ', ' || latitude || ' ' || chr(10)
       || ' Time ' || iottimestamp || '.' AS message,
       CASE WHEN regexp_full_match(myphone, '\d{10}') THEN 'sent' ELSE 'failed' END AS status
FROM valid_alerts
