SELECT message_id, licenseplate, speed, endpoint, message FROM driver_texts
