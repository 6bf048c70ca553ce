-- uses: managed_properties
SELECT property_manager_name, source, count(*) FILTER (is_open) AS open_count,
       coalesce(sum(weighted_monthly_rent) FILTER (is_open), 0) AS open_weighted_rent,
       count(*) FILTER (stage = 'Closed Won') AS won_count,
       coalesce(sum(expected_monthly_rent) FILTER (stage = 'Closed Won'), 0) AS won_monthly_rent,
       count(*) FILTER (stage = 'Closed Lost') AS lost_count,
       round((100000 * won_count // nullif(won_count + lost_count, 0)) * 0.00001, 4) AS win_rate
FROM (SELECT *, (stage IN ('Closed Won', 'Closed Lost')) IS NOT TRUE AS is_open
      FROM leasing_opportunities)
JOIN managed_properties USING (property_id)
GROUP BY property_manager_name, source
