-- uses: budget_watchlist, top_expense_overruns, ar_watchlist, top_ar_balances, vendor_watchlist
-- uses: vendor_exception_mix, backlog_watchlist, top_backlogs, manager_compliance_top
-- uses: findings_watchlist
SELECT 'budget_watchlist' AS section, place, property_id AS item, total_expense_variance AS measure
FROM budget_watchlist
UNION SELECT 'top_expense_overruns', place, property_id, total_expense_variance
FROM top_expense_overruns
UNION SELECT 'ar_watchlist', place, tenant_id, latest_outstanding_balance FROM ar_watchlist
UNION SELECT 'top_ar_balances', place, tenant_id, latest_outstanding_balance FROM top_ar_balances
UNION SELECT 'vendor_watchlist', place, vendor_id, exception_invoice_count FROM vendor_watchlist
UNION SELECT 'vendor_exception_mix', place, vendor_id, exception_invoice_count
FROM vendor_exception_mix
UNION SELECT 'backlog_watchlist', place, property_id, active_backlog_count FROM backlog_watchlist
UNION SELECT 'top_backlogs', place, property_id, active_backlog_count FROM top_backlogs
UNION SELECT 'manager_compliance_top', place, property_manager_name, high_severity_open_count
FROM manager_compliance_top
UNION SELECT 'findings_watchlist', place, review_id, NULL FROM findings_watchlist
