-- uses: comparable_line_fields, comparable_file_headers
SELECT file_name, 1::BIGINT AS line_no,
       if(header_count = 0, 'missing header', 'wrong header') AS reason,
       header_count::INT AS field_count, 12 AS expected_count
FROM comparable_file_headers
WHERE NOT header_ok
UNION ALL
SELECT file_name, line_no,
       CASE WHEN fields IS NULL THEN 'bad quoting'
            WHEN len(fields) < header_count THEN 'too few fields'
            ELSE 'too many fields' END,
       len(fields)::INT, header_count::INT
FROM comparable_line_fields JOIN comparable_file_headers USING (file_name)
WHERE line_no > 1 AND header_count > 0 AND len(fields) IS DISTINCT FROM header_count
