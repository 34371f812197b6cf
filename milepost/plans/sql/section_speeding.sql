SELECT origin.message_id AS from_message, destination.message_id AS to_message, licenseplate,
       miles, mph, coalesce(greatest(origin.speed, destination.speed), 0) <= 75 AS undetected
FROM legs
WHERE seconds <= 1800 AND miles >= 1 AND mph > 75 AND mph <= 200
