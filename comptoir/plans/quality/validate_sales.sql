SELECT sale_id, rule_name FROM sale_violations
