-- uses: comparable_file_headers, load_comparable_rentals
SELECT file_name, header_ok, count(*) FILTER (lines.line_no > 1) AS data_lines,
       count(loaded.line_no) AS accepted_lines, data_lines - accepted_lines AS rejected_lines,
       coalesce(sum(estimated_gross_income), 0) AS total_gross_income
FROM comparable_rental_lines AS lines
JOIN comparable_file_headers USING (file_name)
LEFT JOIN load_comparable_rentals AS loaded USING (file_name, line_no)
GROUP BY file_name, header_ok
