SELECT client_id, count(*) AS messages,
       count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND coalesce(licenseplate, '') = '') AS no_plate,
       count(*) FILTER (readable AND clocked_at IS NULL) AS no_time,
       count(*) FILTER (readable AND NOT has_position) AS no_position,
       count(*) FILTER (readable AND speed IS NULL) AS no_speed,
       count(payload) - count(DISTINCT payload) AS redelivered
FROM readings
GROUP BY client_id
