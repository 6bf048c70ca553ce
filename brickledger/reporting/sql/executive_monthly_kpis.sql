-- uses: monthly_management_report
SELECT * EXCLUDE (portfolio_management_fee, billed_rent, amount_paid,
                  average_estimated_work_order_cost, compliance_review_count,
                  expected_monthly_rent, closed_won_count, closed_lost_count)
FROM monthly_management_report
