WITH quarters AS ${reported_quarters}, measures AS (
    SELECT a.ticker, a.fiscal_year, a.fiscal_quarter, a.q,
           if(a.net_income > 0, a.free_cash_flow / a.net_income, NULL) AS fcf_conversion_up,
           a.backlog::DOUBLE AS backlog_durable,
           a.gross_margin::DOUBLE AS pricing_power,
           (a.operating_income - b.operating_income) / nullif(a.revenue - b.revenue, 0) AS incremental_margin_down,
           91 * a.receivables / nullif(a.revenue, 0) AS dso_up,
           91 * a.inventory / nullif(a.cogs, 0) AS inventory_build
    FROM quarters a
    LEFT JOIN quarters b ON b.ticker = a.ticker AND b.q = a.q - 1
), by_flag AS (
    UNPIVOT measures ON COLUMNS(* EXCLUDE (ticker, fiscal_year, fiscal_quarter, q)) INTO NAME flag VALUE measure
)
SELECT a.ticker, a.fiscal_year, a.fiscal_quarter, a.flag,
       if(a.flag IN ('fcf_conversion_up', 'backlog_durable', 'pricing_power'), 'green', 'red') AS color,
       a.measure AS value_now, b.measure AS value_before
FROM by_flag a
JOIN by_flag b ON b.ticker = a.ticker AND b.flag = a.flag AND b.q = a.q - 1
WHERE CASE a.flag WHEN 'backlog_durable' THEN a.measure >= b.measure
                  WHEN 'incremental_margin_down' THEN round(a.measure - b.measure, 12) < 0
                  ELSE round(a.measure - b.measure, 12) > 0 END
UNION ALL
SELECT ticker, fiscal_year, fiscal_quarter, 'guidance_cut', 'red', midpoint::DOUBLE, prior_midpoint::DOUBLE
FROM ${guidance_revisions}
WHERE metric = 'revenue' AND is_last AND midpoint < prior_midpoint
