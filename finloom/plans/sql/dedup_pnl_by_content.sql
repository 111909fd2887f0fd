SELECT *, count(*) OVER same_content AS copies
FROM pnl_raw
WINDOW same_content AS (PARTITION BY period, business_segment, region, customer, product, revenue, cogs, remark)
QUALIFY row_number() OVER (same_content ORDER BY line_id NULLS LAST, ingested_at) = 1
