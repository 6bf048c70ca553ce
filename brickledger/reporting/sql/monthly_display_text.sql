-- uses: monthly_management_report, monthly_figures
-- The report with maps from each measure to its text, its change's text and its direction.
SELECT *, month > min(month) OVER () AS has_prior, month = max(month) OVER () AS is_latest
FROM monthly_management_report
JOIN (SELECT month, map_from_entries(list((metric, shown))) AS shown,
             map_from_entries(list((metric, change_shown))) AS moved,
             map_from_entries(list((metric, direction))) AS went
      FROM monthly_figures GROUP BY month) USING (month)
