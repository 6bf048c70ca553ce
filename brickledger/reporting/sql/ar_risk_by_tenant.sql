-- uses: ar_aging
SELECT * EXCLUDE (total_billed_rent, total_amount_paid)
         RENAME (property_manager_name AS property_manager)
FROM ar_aging
