-- uses: load_comparable_rentals
WITH peers AS (
    SELECT neighborhood, building_classification, report_year AS source_report_year,
           round(((estimated_gross_income::DECIMAL(28, 3) * 1000)::HUGEINT
                  // gross_sqft)::DECIMAL(30, 0) * 0.001, 2) AS rate
    FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM load_comparable_rentals)
    WHERE estimated_gross_income IS NOT NULL AND gross_sqft > 0
), rated AS (
    SELECT *, round(((base_estimated_gross_income::DECIMAL(28, 3) * 1000)::HUGEINT
                     // if(gross_sqft > 0, gross_sqft, NULL))::DECIMAL(30, 0) * 0.001, 2)
                  AS income_per_sqft
    FROM base_properties
)
SELECT property_id, income_per_sqft, count(rate) AS peer_count, median(rate::DOUBLE) AS peer_median,
       avg((rate < income_per_sqft)::INT) AS share_below
FROM rated LEFT JOIN peers USING (neighborhood, building_classification, source_report_year)
GROUP BY property_id, income_per_sqft
