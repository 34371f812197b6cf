SELECT licenseplate, count(*) AS legs, count(*) FILTER (impossible) AS impossible_legs,
       max(miles) FILTER (impossible) AS max_miles,
       min(destination.clocked_at) FILTER (impossible) AS first_seen
FROM (SELECT *, miles >= 5 AND mph > 200 AS impossible FROM legs)
GROUP BY licenseplate
HAVING impossible_legs > 0
