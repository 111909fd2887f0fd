WITH facts AS (SELECT * FROM ${latest_issues} WHERE segment IS NULL)
SELECT g.ticker, g.fiscal_year, g.fiscal_quarter, g.metric,
       least(g.low_amount, g.high_amount) AS range_low, greatest(g.low_amount, g.high_amount) AS range_high,
       ((g.low_amount + g.high_amount) * 0.5)::DECIMAL(24, 5) AS midpoint, r.amount AS reported,
       CASE WHEN r.amount IS NULL THEN 'unreported' WHEN r.amount < range_low THEN 'below'
            WHEN r.amount > range_high THEN 'above' ELSE 'within' END AS outcome,
       (r.amount - midpoint)::DECIMAL(24, 5) AS gap
FROM facts g
LEFT JOIN facts r ON r.ticker = g.ticker AND r.metric = g.metric AND r.q = g.q AND r.kind = 'reported'
WHERE g.kind = 'guidance' AND g.low_amount IS NOT NULL AND g.high_amount IS NOT NULL
