SELECT c.envelope_id, c.pos, c.licenseplate, c.iottimestamp,
       count(a.pos) AS alerts, min(a.received_at) AS first_alert_at
FROM change_records c
LEFT JOIN valid_alerts a
    ON a.licenseplate = c.licenseplate AND a.iottimestamp = c.iottimestamp
   AND a.received_at BETWEEN c.received_at - INTERVAL 15 MINUTE
                         AND c.received_at + INTERVAL 15 MINUTE
WHERE c.status = 'ok' AND c.event_name = 'INSERT'
GROUP BY ALL
