-- uses: ar_aging
SELECT (row_number() OVER (ORDER BY latest_outstanding_balance DESC, property_id, tenant_id,
                                    high_risk DESC))::INT AS place,
       property_id, tenant_id,
       if(length(tenant_name) > 42, left(tenant_name, 39) || '...', tenant_name) AS bar_label,
       latest_outstanding_balance,
       if(latest_outstanding_balance < 0, '$-', '$')
           || CASE WHEN size >= 1e6 THEN format('{:,.1f}M', round_even(size / 1e5, 0) / 10)
                   WHEN size >= 1e3 THEN format('{:,}K', round_even(size / 1e3, 0)::BIGINT)
                   ELSE format('{:,}', round_even(size, 0)::BIGINT) END AS amount_label,
       high_risk
FROM (SELECT *, abs(latest_outstanding_balance)::DOUBLE AS size,
             ar_risk_status LIKE '% AR risk' AS high_risk
      FROM ar_aging)
WHERE size IS NOT NULL
QUALIFY place <= 10
