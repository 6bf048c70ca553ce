-- uses: comparable_line_fields
SELECT files.file_name,
       coalesce(len(fields), 0) AS header_count,
       coalesce(fields = ['Boro-Block-Lot', 'Address', 'Neighborhood', 'Building Classification',
                          'Total Units', 'Year Built', 'Gross SqFt', 'Estimated Gross Income',
                          'Estimated Expense', 'Net Operating Income', 'Full Market Value',
                          'Report Year'], false) AS header_ok
FROM (SELECT DISTINCT file_name FROM comparable_rental_lines) AS files
LEFT JOIN comparable_line_fields AS first_line
       ON first_line.file_name = files.file_name AND first_line.line_no = 1
