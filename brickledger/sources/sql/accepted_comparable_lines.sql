-- uses: comparable_line_fields, comparable_file_headers
SELECT file_name, line_no, [nullif(f, '') FOR f IN fields] AS cells
FROM comparable_line_fields JOIN comparable_file_headers USING (file_name)
WHERE header_ok AND line_no > 1 AND len(fields) = 12
