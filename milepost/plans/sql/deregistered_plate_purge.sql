SELECT *
FROM stored_violations
WHERE licenseplate NOT IN (SELECT licenseplate FROM last_edits WHERE change_kind = 'delete')
