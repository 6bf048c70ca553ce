-- uses: rule_checks
SELECT * EXCLUDE (rule_no) FROM rule_checks WHERE rule_no <= 6
