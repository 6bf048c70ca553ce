-- uses: month_over_month
SELECT if(metric LIKE '%count', 'operating_risk', if(metric LIKE 'ar%', 'ar', 'financial'))
           AS chart,
       month, metric, metric_value,
       coalesce(if(metric LIKE '%count', format('{:,}', metric_value::BIGINT),
                   if(metric_value < 0, '$-', '$')
                       || format('{:,.1f}M', round_even(abs(metric_value) / 1e5, 0) / 10)),
                'n/a') AS value_label
FROM month_over_month
