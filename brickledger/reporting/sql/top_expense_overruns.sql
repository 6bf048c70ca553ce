-- uses: budget_variance
SELECT (row_number() OVER (ORDER BY total_expense_variance DESC, property_id))::INT AS place,
       property_id,
       if(length(property_address) > 42, left(property_address, 39) || '...', property_address)
           AS bar_label,
       total_expense_variance,
       if(total_expense_variance < 0, '$-', '$')
           || CASE WHEN size >= 1e6 THEN format('{:,.1f}M', round_even(size / 1e5, 0) / 10)
                   WHEN size >= 1e3 THEN format('{:,}K', round_even(size / 1e3, 0)::BIGINT)
                   ELSE format('{:,}', round_even(size, 0)::BIGINT) END AS amount_label
FROM (SELECT *, abs(total_expense_variance)::DOUBLE AS size FROM budget_variance)
WHERE size IS NOT NULL
QUALIFY place <= 10
