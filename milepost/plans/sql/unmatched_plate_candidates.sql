WITH strays AS (
    SELECT licenseplate, upper(regexp_replace(licenseplate, '[^A-Za-z0-9]', '', 'g')) AS form,
           count(*) AS violations
    FROM violations
    ANTI JOIN driver_registry USING (licenseplate)
    GROUP BY licenseplate
),
known AS (
    SELECT licenseplate AS candidate,
           upper(regexp_replace(licenseplate, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM first_drivers
)
SELECT licenseplate, candidate, levenshtein(s.form, k.form)::INTEGER AS distance, violations,
       count(*) OVER (PARTITION BY licenseplate ORDER BY distance) = 1 AS best
FROM strays s
JOIN known k ON levenshtein(s.form, k.form) <= 1
WHERE len(s.form) >= 4 AND len(k.form) >= 4
