WITH sent AS (
    SELECT *, try_cast(iottimestamp AS TIMESTAMP) AS clocked_at
    FROM valid_alerts
    WHERE regexp_full_match(iottimestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
      AND year(clocked_at) >= 1
),
owners AS (SELECT licenseplate, list(myphone) AS phones FROM driver_registry GROUP BY ALL)
SELECT envelope_id, pos, a.licenseplate, a.myphone, change_id,
       CASE WHEN change_kind = 'set' AND e.myphone = a.myphone THEN 'right_phone'
            WHEN change_kind = 'set' THEN 'wrong_phone'
            WHEN change_kind = 'delete' OR phones IS NULL THEN 'unregistered'
            WHEN list_contains(phones, a.myphone) THEN 'right_phone'
            ELSE 'wrong_phone'
       END AS verdict
FROM sent a
LEFT JOIN owners o ON a.licenseplate = o.licenseplate
LEFT JOIN edits e ON a.licenseplate = e.licenseplate AND changed_at <= clocked_at
QUALIFY row_number() OVER (
    PARTITION BY envelope_id, pos ORDER BY changed_at DESC, change_id DESC
) = 1
