SELECT message_id, shard_id, v.licenseplate, speed,
       CASE WHEN arrived_at < TIMESTAMP '2024-03-18' THEN 1 ELSE 2 END AS run_no,
       (d.licenseplate IS NOT NULL)::BIGINT AS alerts
FROM violations v
LEFT JOIN first_drivers d ON v.licenseplate = d.licenseplate
