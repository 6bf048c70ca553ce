-- uses: source_rows, orphan_keys, rule_violation_rows, valid_days
WITH facts(table_name, amount_column) AS (
    VALUES ('monthly_financials', 'net_operating_income'), ('vendor_invoices', 'invoice_amount'),
           ('accounts_receivable', 'outstanding_balance'), ('work_orders', 'estimated_cost'),
           ('compliance_reviews', NULL), ('leasing_opportunities', 'expected_monthly_rent')
), records AS (
    SELECT table_name, content, content ->> json_keys(content)[1] AS record_id,
           (content ->> amount_column)::DECIMAL(28, 2) AS amount,
           row_number() OVER (PARTITION BY table_name, content) > 1 AS is_copy,
           count(DISTINCT content) OVER (PARTITION BY table_name, record_id) > 1 AS shares_key
    FROM source_rows JOIN facts USING (table_name)
), cells AS (
    SELECT table_name, record_id, unnest(json_keys(content)) AS column_name,
           unnest(content ->> '$.*') AS key_value
    FROM records
), flaws AS (
    SELECT table_name, record_id, bool_or(row_count > 0) AS is_orphan,
           bool_or(key_value IS NULL AND (table_name || '.' || column_name) NOT IN (
               'vendor_invoices.gl_code', 'vendor_invoices.paid_date', 'work_orders.tenant_id',
               'work_orders.closed_date', 'work_orders.days_to_close')) AS lacks_value,
           bool_or(regexp_matches(column_name, '_date$|_start$')
                   AND key_value IS NOT NULL AND day IS NULL) AS has_bad_date
    FROM cells
    LEFT JOIN orphan_keys USING (table_name, column_name, key_value)
    LEFT JOIN valid_days ON written = key_value
    GROUP BY table_name, record_id
), judged AS (
    SELECT table_name, amount,
           CASE WHEN is_copy THEN 'copy'
                WHEN record_id IS NULL OR shares_key THEN 'bad key'
                WHEN lacks_value THEN 'missing value'
                WHEN is_orphan THEN 'orphan'
                WHEN has_bad_date THEN 'bad date'
                WHEN EXISTS (FROM rule_violation_rows WHERE area = table_name AND status = 'FAIL'
                             AND record_id = records.record_id) THEN 'broken rule'
                ELSE 'published' END AS outcome
    FROM records LEFT JOIN flaws USING (table_name, record_id)
)
SELECT table_name, outcome, count(judged.outcome) AS row_count, coalesce(sum(amount), 0) AS amount
FROM (SELECT table_name, unnest(['copy', 'bad key', 'missing value', 'orphan', 'bad date',
                                 'broken rule', 'published']) AS outcome FROM facts)
LEFT JOIN judged USING (table_name, outcome)
GROUP BY table_name, outcome
