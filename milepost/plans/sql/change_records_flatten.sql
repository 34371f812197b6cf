SELECT envelope_id, pos, event_name, sequence_number, status,
       unnest(CASE WHEN status = 'ok' THEN struct_pack(
           iottimestamp, licenseplate, longitude, latitude, city, state, speed
       ) END)
FROM change_records
