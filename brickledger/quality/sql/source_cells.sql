-- uses: source_rows
-- Every cell of the eleven typed tables as text.
SELECT table_name, unnest(json_keys(content)) AS column_name, unnest(content ->> '$.*') AS cell
FROM source_rows
WHERE table_name <> 'comparable_rental_lines'
