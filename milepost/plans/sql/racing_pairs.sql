SELECT a.licenseplate AS plate_a, b.licenseplate AS plate_b,
       count(DISTINCT a.client_id) AS devices, count(*) AS meetings,
       max(greatest(a.speed, b.speed)) AS max_speed
FROM passes a
JOIN passes b
    ON a.client_id = b.client_id AND a.licenseplate < b.licenseplate
   AND b.clocked_at BETWEEN a.clocked_at - INTERVAL 5 SECOND AND a.clocked_at + INTERVAL 5 SECOND
WHERE a.speed > 75 AND b.speed > 75
GROUP BY plate_a, plate_b
HAVING devices >= 3
