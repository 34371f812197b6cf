SELECT message_id, shard_id, client_id, arrived_at, payload,
       document IS NOT NULL AS readable,
       document ->> 'iottimestamp' AS iottimestamp,
       document ->> 'licensePlate' AS licenseplate,
       document ->> 'longitude' AS longitude,
       document ->> 'latitude' AS latitude,
       document ->> 'city' AS city,
       document ->> 'state' AS state,
       document ->> 'speed' AS raw_speed
FROM payload_objects
