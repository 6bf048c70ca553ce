-- uses: accepted_comparable_lines
WITH typed AS (
    SELECT *,
           [if(regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?'), try_cast(c AS DOUBLE), NULL)
            FOR c IN cells] AS numbers,
           [try_cast(regexp_extract(c, '^(-?[0-9]+)(\.0+)?$', 1) AS INT) FOR c IN cells] AS wholes
    FROM accepted_comparable_lines
)
SELECT file_name, line_no, cells[1] AS boro_block_lot, cells[2] AS address,
       cells[3] AS neighborhood, cells[4] AS building_classification, wholes[5] AS total_units,
       wholes[6] AS year_built, wholes[7] AS gross_sqft, numbers[8] AS estimated_gross_income,
       numbers[9] AS estimated_expense, numbers[10] AS net_operating_income,
       numbers[11] AS full_market_value, wholes[12] AS report_year
FROM typed
