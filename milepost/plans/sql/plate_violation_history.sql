WITH pooled AS (
    SELECT licenseplate, iottimestamp, speed FROM archive_pieces
    UNION ALL
    SELECT licenseplate, iottimestamp, speed FROM stored_violations
    UNION ALL
    SELECT licenseplate, iottimestamp, speed FROM change_records WHERE status = 'ok'
    UNION ALL
    SELECT licenseplate, iottimestamp, speed FROM readings
),
offences AS (
    SELECT licenseplate, try_cast(iottimestamp AS TIMESTAMP) AS clocked_at, max(speed) AS speed
    FROM pooled
    WHERE regexp_full_match(iottimestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
      AND year(clocked_at) >= 1 AND licenseplate IS NOT NULL AND speed > 75
    GROUP BY ALL
)
SELECT licenseplate, date_trunc('month', clocked_at)::DATE AS month, count(*) AS offences,
       max(speed) AS max_speed,
       (sum(count(*)) OVER (PARTITION BY licenseplate ORDER BY month))::BIGINT AS offences_to_date
FROM offences
GROUP BY licenseplate, month
