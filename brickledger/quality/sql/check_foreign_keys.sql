-- uses: foreign_key_columns, orphan_keys
SELECT table_name AS area, format('foreign key {0} -> {0}', column_name) AS check_name,
       if(count(key_value) = 0, 'PASS', 'FAIL') AS status, count(key_value) AS failures,
       array_to_string(min(key_value, 10), ',') AS orphan_sample
FROM foreign_key_columns LEFT JOIN orphan_keys USING (table_name, column_name)
GROUP BY table_name, column_name
