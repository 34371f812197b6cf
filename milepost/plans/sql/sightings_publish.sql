SELECT replace(strftime(make_timestamp(epoch_us(seen_at)), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
           AS iottimestamp,
       fields[1] AS licenseplate, fields[2] AS longitude, fields[3] AS latitude,
       fields[4] AS city, fields[5] AS state, fields[6] AS speed
FROM (SELECT *, string_split(line_text, ',') AS fields FROM sighting_lines)
WHERE line_no > 0 AND seen_at IS NOT NULL AND len(fields) >= 6
