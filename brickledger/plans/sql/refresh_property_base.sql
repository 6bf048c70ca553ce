-- uses: load_comparable_rentals
WITH newest AS (
    SELECT * FROM load_comparable_rentals
    WHERE report_year BETWEEN 1000 AND 9999 AND estimated_gross_income + estimated_expense
          + net_operating_income + full_market_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY boro_block_lot
                               ORDER BY report_year DESC, file_name DESC, line_no DESC) = 1
), updates AS (
    SELECT property_id, 'updated' AS outcome, source_report_year AS previous_report_year,
           report_year AS source_report_year,
           coalesce(newest.total_units, own.total_units) AS total_units,
           coalesce(newest.gross_sqft, own.gross_sqft) AS gross_sqft,
           try_cast(estimated_gross_income::TEXT AS DECIMAL(18, 2)) AS base_estimated_gross_income,
           try_cast(estimated_expense::TEXT AS DECIMAL(18, 2)) AS base_estimated_expense,
           try_cast(net_operating_income::TEXT AS DECIMAL(18, 2)) AS base_net_operating_income,
           try_cast(full_market_value::TEXT AS DECIMAL(18, 2)) AS base_full_market_value,
           file_name, line_no
    FROM base_properties AS own JOIN newest ON boro_block_lot = source_boro_block_lot
    WHERE own.source_report_year IS NULL OR own.source_report_year < report_year
)
SELECT * FROM updates
UNION ALL
SELECT property_id,
       if(source_boro_block_lot IN (SELECT boro_block_lot FROM newest), 'kept', 'no record'),
       source_report_year, source_report_year, total_units, gross_sqft, base_estimated_gross_income,
       base_estimated_expense, base_net_operating_income, base_full_market_value, NULL, NULL
FROM base_properties ANTI JOIN updates USING (property_id)
