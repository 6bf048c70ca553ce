-- uses: invoice_exceptions
WITH leaders AS (
    SELECT (row_number() OVER (ORDER BY exception_invoice_count DESC, vendor_id, vendor_name))::INT
               AS place, *
    FROM invoice_exceptions
    QUALIFY place <= 10
), parts AS (
    SELECT place, vendor_id,
           if(length(vendor_name) > 42, left(vendor_name, 39) || '...', vendor_name) AS bar_label,
           exception_invoice_count, unnest([1, 2, 3, 4, 5]) AS component_no,
           unnest(['Late payment', 'Potential duplicate review', 'Missing GL code',
                   'Pending approval', 'Rejected']) AS component,
           unnest([late_payment_count, potential_duplicate_review_count, missing_gl_code_count,
                   pending_approval_count, rejected_invoice_count]) AS component_count
    FROM leaders
)
SELECT *, (sum(component_count) OVER (PARTITION BY place ORDER BY component_no))::BIGINT
          - component_count AS stack_offset
FROM parts
