-- uses: monthly_note_figures
-- Without the sentences, whose wording is free.
SELECT * FROM monthly_note_figures WHERE section IN ('financial', 'ar')
