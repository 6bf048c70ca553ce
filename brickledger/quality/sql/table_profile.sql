-- uses: source_rows, source_columns, null_profile
SELECT table_name,
       (SELECT count(*) FROM source_rows WHERE table_name = c.table_name) AS row_count,
       count(*)::INT AS column_count,
       (SELECT count(*) - count(DISTINCT content) FROM source_rows WHERE table_name = c.table_name)
           AS duplicate_rows,
       coalesce(sum(missing_rows), 0)::BIGINT AS missing_cells,
       count(missing_rows)::INT AS missing_columns
FROM source_columns AS c LEFT JOIN null_profile USING (table_name, column_name)
GROUP BY table_name
