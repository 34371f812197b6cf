SELECT 'speed-alerts' AS topic, 'sms' AS protocol, endpoint, min(received_at) AS subscribed_at
FROM valid_alerts
GROUP BY endpoint
