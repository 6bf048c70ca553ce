-- Every line with its unquoted fields; null when a quoted field does not close properly.
WITH trimmed AS (
    SELECT file_name, line_no, line_text,
           regexp_replace(if(line_no = 1 AND starts_with(line_text, chr(65279)),
                             substr(line_text, 2), line_text), '\r$', '') AS body
    FROM comparable_rental_lines
), tokens AS (
    SELECT *, regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM trimmed
)
SELECT file_name, line_no, line_text,
       CASE WHEN body = '' THEN []
            WHEN array_to_string(raw, ',') = body THEN
                [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN raw]
       END AS fields
FROM tokens
