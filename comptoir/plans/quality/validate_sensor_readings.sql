SELECT table_name, reading_id, rule_name FROM reading_violations
