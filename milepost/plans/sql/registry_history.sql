WITH states AS (
    SELECT licenseplate, changed_at AS valid_from,
           CASE WHEN change_kind = 'set' THEN struct_pack(first_name, last_name, myphone) END
               AS holder
    FROM edits
    QUALIFY change_id = max(change_id) OVER (PARTITION BY licenseplate, changed_at)
    UNION ALL
    SELECT licenseplate, NULL, struct_pack(first_name, last_name, myphone) FROM first_drivers
),
turns AS (
    SELECT *
    FROM states
    QUALIFY holder IS DISTINCT FROM
            lag(holder) OVER (PARTITION BY licenseplate ORDER BY valid_from NULLS FIRST)
)
SELECT licenseplate, (count(holder) OVER in_order)::INTEGER AS period_no,
       valid_from, lead(valid_from) OVER in_order AS valid_to,
       holder.first_name, holder.last_name, holder.myphone
FROM turns
WINDOW in_order AS (PARTITION BY licenseplate ORDER BY valid_from NULLS FIRST)
QUALIFY holder IS NOT NULL
