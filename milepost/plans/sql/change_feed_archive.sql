SELECT to_json({iottimestamp: iottimestamp, licensePlate: licenseplate, longitude: longitude,
                latitude: latitude, city: city, state: state, speed: speed})::VARCHAR AS line
FROM change_records
WHERE status = 'ok'
