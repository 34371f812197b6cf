SELECT time_bucket(INTERVAL 15 MINUTE, clocked_at) - to_minutes(earlier) AS window_start, state,
       count(*) AS readings, avg(speed) AS mean_speed,
       avg((speed > 75)::INTEGER) AS violation_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM readings)
WHERE clocked_at IS NOT NULL AND speed IS NOT NULL
GROUP BY ALL
