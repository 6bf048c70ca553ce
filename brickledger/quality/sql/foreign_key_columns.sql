-- uses: source_columns
SELECT child.table_name, column_name, parent.table_name AS parent
FROM source_columns AS child JOIN source_columns AS parent USING (column_name)
WHERE parent.column_no = 1 AND child.column_no > 1 AND column_name LIKE '%id'
