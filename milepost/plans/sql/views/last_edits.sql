SELECT *
FROM edits
QUALIFY row_number() OVER (PARTITION BY licenseplate ORDER BY changed_at DESC, change_id DESC) = 1
