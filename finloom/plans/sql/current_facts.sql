SELECT * EXCLUDE (issued_on, q) FROM ${latest_issues}
