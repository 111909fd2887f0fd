SELECT coalesce(standard_segment, business_segment) AS segment, period, currency, count(*) AS line_count,
       sum(amount)::DECIMAL(30, 2) AS total_revenue
FROM ${latest_pnl_lines}
WHERE amount IS NOT NULL
GROUP BY ALL
