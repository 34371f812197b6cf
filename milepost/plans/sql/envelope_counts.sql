SELECT feed, envelope_id,
       CASE WHEN json_type(records) = 'ARRAY' THEN json_array_length(records)::INTEGER END
           AS n_records
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.Records') AS records
    FROM (
        SELECT 'alert' AS feed, * FROM alert_envelopes
        UNION ALL
        SELECT 'change' AS feed, * FROM change_envelopes
    )
)
