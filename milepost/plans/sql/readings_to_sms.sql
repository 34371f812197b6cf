SELECT endpoint, message FROM driver_texts
