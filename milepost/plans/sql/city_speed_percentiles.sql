SELECT state, city, len(speeds) AS readings,
       speeds[(50 * len(speeds) + 99) // 100] AS p50,
       speeds[(85 * len(speeds) + 99) // 100] AS p85,
       speeds[(95 * len(speeds) + 99) // 100] AS p95,
       violation_share
FROM (
    SELECT state, city, list(speed ORDER BY speed) AS speeds,
           avg((speed > 75)::INTEGER) AS violation_share
    FROM readings
    WHERE speed IS NOT NULL
    GROUP BY ALL
)
