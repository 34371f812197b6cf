SELECT file_id, line_no,
       (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INTEGER AS row_no, line_text
FROM sighting_lines
WHERE line_no > 0
QUALIFY row_no <= 10
