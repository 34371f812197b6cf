SELECT arrived_at::DATE AS day, count(*) AS messages,
       count(*) FILTER (r.speed > 75) AS violations,
       count(d.licenseplate) FILTER (r.speed > 75) AS matched,
       count(t.message) AS complete,
       count(*) FILTER (regexp_full_match(t.endpoint, '\+1\d{10}')) AS dialable
FROM readings r
LEFT JOIN first_drivers d ON r.licenseplate = d.licenseplate
LEFT JOIN driver_texts t ON r.message_id = t.message_id
GROUP BY day
