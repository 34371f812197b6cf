SELECT state, speed_limit::INTEGER AS speed_limit,
       count(*) FILTER (speed > speed_limit) AS violations,
       count(DISTINCT r.licenseplate) FILTER (speed > speed_limit) AS plates,
       count(d.licenseplate) FILTER (speed > speed_limit) AS alerts
FROM (SELECT *, unnest(generate_series(60, 110, 5)) AS speed_limit FROM readings) r
LEFT JOIN first_drivers d ON r.licenseplate = d.licenseplate
WHERE speed IS NOT NULL
GROUP BY ALL
