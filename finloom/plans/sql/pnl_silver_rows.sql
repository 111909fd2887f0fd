SELECT line_id, period, business_segment, revenue, revenue_amount
FROM ${pnl_readings}
WHERE revenue_amount IS NOT NULL
