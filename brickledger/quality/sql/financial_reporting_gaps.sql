WITH due AS (
    SELECT property_id, asset_status, unnest([make_date(2025, m, 1) FOR m IN range(1, 13)]) AS month
    FROM base_properties
), reported AS (
    SELECT DISTINCT property_id, date_trunc('month', month) AS month, true AS is_reported
    FROM monthly_financials
)
SELECT property_id, asset_status, count(is_reported)::INT AS months_reported,
       string_agg(strftime(month, '%Y-%m'), ',' ORDER BY month) FILTER (is_reported IS NULL)
           AS missing_months
FROM due LEFT JOIN reported USING (property_id, month)
WHERE month <= (SELECT max(month) FROM monthly_financials)
GROUP BY property_id, asset_status
HAVING missing_months IS NOT NULL
