-- uses: rule_names, rule_violation_rows
SELECT rule_no, area, check_name, coalesce(max(status), 'PASS') AS status,
       coalesce(sum(violating_rows), 0)::BIGINT AS failures
FROM rule_names LEFT JOIN rule_violation_rows USING (area, check_name)
GROUP BY rule_no, area, check_name
