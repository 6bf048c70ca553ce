-- uses: source_cells
SELECT table_name, column_name, count(*) - count(cell) AS missing_rows,
       missing_rows / count(*) AS missing_pct
FROM source_cells
GROUP BY table_name, column_name
HAVING missing_rows > 0
