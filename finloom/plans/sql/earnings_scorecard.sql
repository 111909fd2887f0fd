WITH facts AS (
    SELECT *, if(kind = 'guidance', (low_amount + high_amount) * 0.5, amount)::DECIMAL(24, 5) AS figure
    FROM ${latest_issues}
    WHERE segment IS NULL
), items AS (
    SELECT *, unnest(['revenue', 'eps_diluted', 'gross_margin', 'operating_margin', 'free_cash_flow',
                      'guidance_revenue', 'guidance_eps_diluted']) AS line_item
    FROM (SELECT DISTINCT ticker, fiscal_year, fiscal_quarter, q FROM facts WHERE kind = 'reported')
), lines AS (
    SELECT *, replace(line_item, 'guidance_', '') AS metric,
           if(line_item LIKE 'guidance%', 'guidance', 'reported') AS kind,
           q + (line_item LIKE 'guidance%')::INTEGER AS about
    FROM items
)
SELECT l.ticker, l.fiscal_year, l.fiscal_quarter, line_item, a.figure AS reported, c.figure AS consensus,
       CASE WHEN a.figure > c.figure THEN 'Beat' WHEN a.figure < c.figure THEN 'Miss'
            WHEN a.figure = c.figure THEN 'Inline' ELSE 'NA' END AS verdict,
       100 * (a.figure - r4.figure) / nullif(abs(r4.figure), 0) AS yoy_pct,
       100 * (a.figure - r1.figure) / nullif(abs(r1.figure), 0) AS qoq_pct
FROM lines l
LEFT JOIN facts a ON a.ticker = l.ticker AND a.metric = l.metric AND a.kind = l.kind AND a.q = about
LEFT JOIN facts c ON c.ticker = l.ticker AND c.metric = l.metric AND c.kind = 'consensus' AND c.q = about
LEFT JOIN facts r1 ON r1.ticker = l.ticker AND r1.metric = l.metric AND r1.kind = 'reported' AND r1.q = about - 1
LEFT JOIN facts r4 ON r4.ticker = l.ticker AND r4.metric = l.metric AND r4.kind = 'reported' AND r4.q = about - 4
