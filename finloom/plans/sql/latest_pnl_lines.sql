SELECT *, count(*) OVER (PARTITION BY line_id) AS copies
FROM ${pnl_readings}
WHERE line_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY ingested_at DESC, period DESC NULLS LAST, business_segment DESC NULLS LAST, region DESC NULLS LAST,
             customer DESC NULLS LAST, product DESC NULLS LAST, revenue DESC NULLS LAST, cogs DESC NULLS LAST,
             remark DESC NULLS LAST) = 1
