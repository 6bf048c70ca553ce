-- uses: source_cells, foreign_key_columns
SELECT used.table_name, used.column_name, used.cell AS key_value, count(*) AS row_count
FROM source_cells AS used
JOIN foreign_key_columns USING (table_name, column_name)
ANTI JOIN source_cells AS known
       ON known.table_name = parent AND known.column_name = used.column_name
      AND known.cell = used.cell
WHERE used.cell IS NOT NULL
GROUP BY ALL
