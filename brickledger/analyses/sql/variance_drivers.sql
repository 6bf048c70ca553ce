-- uses: managed_properties
WITH amounts AS (
    SELECT month, property_id, unnest(['income shortfall', 'expense overrun']) AS kind,
           unnest([-sum(income_variance), sum(expense_variance)]) AS amount
    FROM monthly_financials
    WHERE month IS NOT NULL AND property_id IS NOT NULL
    GROUP BY month, property_id
)
SELECT month, kind, (row_number() OVER ranking)::INT AS place, property_id, property_address,
       property_manager_name, amount,
       amount / sum(amount) OVER (PARTITION BY month, kind) AS amount_share,
       sum(amount) OVER ranking / sum(amount) OVER (PARTITION BY month, kind) AS cumulative_share
FROM amounts LEFT JOIN managed_properties USING (property_id)
WHERE amount > 0
WINDOW ranking AS (PARTITION BY month, kind ORDER BY amount DESC, property_id)
QUALIFY place <= 10
