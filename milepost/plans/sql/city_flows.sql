SELECT origin.state AS from_state, origin.city AS from_city,
       destination.state AS to_state, destination.city AS to_city,
       count(*) AS legs, count(DISTINCT licenseplate) AS plates, median(seconds) AS median_seconds
FROM legs
WHERE seconds <= 1800 AND mph <= 200
  AND (from_state || from_city || to_state || to_city) IS NOT NULL
  AND (from_state <> to_state OR from_city <> to_city)
GROUP BY ALL
