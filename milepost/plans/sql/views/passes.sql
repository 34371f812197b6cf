SELECT *
FROM readings
WHERE licenseplate IS NOT NULL AND clocked_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY licenseplate, clocked_at ORDER BY arrived_at, message_id
) = 1
