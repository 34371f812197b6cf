WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.licenseplate AS plate, b.licenseplate AS other
    FROM driver_registry a
    JOIN driver_registry b USING (myphone)
    WHERE regexp_matches(myphone, '[1-9]') AND a.licenseplate <> b.licenseplate
),
reached AS (
    SELECT licenseplate, licenseplate AS plate FROM first_drivers
    UNION
    SELECT licenseplate, other FROM reached JOIN links USING (plate)
)
SELECT licenseplate, min(plate) AS group_plate, count(*) AS group_size
FROM reached
GROUP BY licenseplate
