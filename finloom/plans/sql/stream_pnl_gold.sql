SELECT business_segment, period, sum(revenue_amount) AS total_revenue_usd FROM ${pnl_silver_rows} GROUP BY ALL
