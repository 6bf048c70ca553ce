SELECT table_name, column_name, ordinal_position AS column_no, data_type, expected_rows
FROM information_schema.columns
JOIN (VALUES ('base_properties', 175), ('property_managers', 10), ('tenants', 2145),
             ('vendor_master', 17), ('monthly_financials', 2100), ('accounts_receivable', 25740),
             ('vendor_invoices', 10581), ('work_orders', 3893), ('compliance_reviews', 2200),
             ('leasing_opportunities', 179), ('monthly_control_totals', 12),
             ('comparable_rental_lines', NULL)) AS expected(table_name, expected_rows)
     USING (table_name)
