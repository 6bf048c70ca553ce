-- uses: monthly_display_text, month_over_month, monthly_note_figures, summary_input_gate
-- Without the document, whose wording is free.
SELECT month, strftime(month, '%B %Y') AS month_label, primary_management_focus,
       (SELECT any_value(risk_level) FROM month_over_month WHERE month = latest.month)
           AS risk_level,
       (SELECT count(*) + 7 FROM monthly_note_figures WHERE month = latest.month)::INT
           AS bullet_count
FROM monthly_display_text AS latest
WHERE is_latest AND (SELECT bool_and(passed) FROM summary_input_gate)
