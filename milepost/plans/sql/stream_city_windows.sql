SELECT date_trunc('hour', clocked_at) AS window_start, state, city, count(*) AS readings,
       count(*) FILTER (speed > 75) AS violations, max(speed) AS max_speed
FROM readings
WHERE abs(epoch_us(arrived_at) - epoch_us(clocked_at)) <= 600000000
GROUP BY ALL
