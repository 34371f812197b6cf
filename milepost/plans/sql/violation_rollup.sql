SELECT CASE grouping(state, city, day) WHEN 0 THEN 'day' WHEN 1 THEN 'city' WHEN 3 THEN 'state'
            ELSE 'all'
       END AS level,
       state, city, day, count(*) AS violations, count(DISTINCT licenseplate) AS plates,
       avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT *, clocked_at::DATE AS day FROM stored_rows)
GROUP BY ROLLUP (state, city, day)
HAVING count(*) > 0
