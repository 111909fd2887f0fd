WITH facts AS (SELECT * FROM ${latest_issues} WHERE segment IS NULL)
SELECT g.fact_id, g.ticker, g.fiscal_year, g.fiscal_quarter, g.metric, midpoint,
       (midpoint - prior_midpoint)::DECIMAL(24, 5) AS change_vs_prior,
       (midpoint - c.amount)::DECIMAL(24, 5) AS gap_to_consensus,
       (midpoint - r1.amount) / nullif(abs(r1.amount), 0) AS implied_qoq,
       (midpoint - r4.amount) / nullif(abs(r4.amount), 0) AS implied_yoy,
       if(g.metric = 'operating_margin', midpoint - r4.amount, NULL)::DECIMAL(24, 5) AS margin_effect
FROM ${guidance_revisions} g
LEFT JOIN facts c ON c.ticker = g.ticker AND c.metric = g.metric AND c.kind = 'consensus' AND c.q = g.q
LEFT JOIN facts r1 ON r1.ticker = g.ticker AND r1.metric = g.metric AND r1.kind = 'reported' AND r1.q = g.q - 1
LEFT JOIN facts r4 ON r4.ticker = g.ticker AND r4.metric = g.metric AND r4.kind = 'reported' AND r4.q = g.q - 4
