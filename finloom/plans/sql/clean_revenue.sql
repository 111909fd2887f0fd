SELECT line_id, revenue, currency, amount FROM ${pnl_readings}
