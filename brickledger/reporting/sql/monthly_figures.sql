-- uses: monthly_management_report
-- Every measure of every dated month, with its change and both as display text.
WITH measures AS (
    SELECT month, metric, amount
    FROM (SELECT month, (COLUMNS(* EXCLUDE (month, primary_management_focus)))::DECIMAL(32, 4)
          FROM monthly_management_report WHERE month IS NOT NULL)
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (month))))
)
SELECT *, lag(amount) OVER (PARTITION BY metric ORDER BY month) AS prior, amount - prior AS change,
       if(metric LIKE '%count' OR metric LIKE 'tenants%', '', '$') AS symbol,
       coalesce(if(metric LIKE '%rate',
                   (round_even((amount * 1000)::DOUBLE, 0)::BIGINT * 0.1) || '%',
                   if(amount < 0, '-', '') || symbol
                       || format('{:,}', round_even(abs(amount)::DOUBLE, 0)::BIGINT)),
                'n/a') AS shown,
       coalesce(symbol || format('{:,}', round_even(abs(change)::DOUBLE, 0)::BIGINT), 'n/a')
           AS change_shown,
       if(metric IN ('portfolio_noi', 'portfolio_ebitda'), ['declined', 'was flat', 'improved'],
          ['decreased', 'was flat', 'increased'])[2 + sign(change)] AS direction
FROM measures
