SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
FROM registry_changes
WHERE licenseplate IS NOT NULL AND change_kind IN ('set', 'delete')
