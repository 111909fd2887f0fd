SELECT * EXCLUDE (revenue_amount, amount, currency, standard_segment) FROM ${latest_pnl_lines}
