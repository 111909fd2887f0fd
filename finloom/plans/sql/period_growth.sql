WITH reported AS (SELECT * FROM ${latest_issues} WHERE kind = 'reported')
SELECT r.ticker, r.fiscal_year, r.fiscal_quarter, r.segment, r.metric, r.amount,
       (r.amount - r1.amount) / nullif(abs(r1.amount), 0) AS qoq,
       (r.amount - r4.amount) / nullif(abs(r4.amount), 0) AS yoy
FROM reported r
LEFT JOIN reported r1
       ON r1.ticker = r.ticker AND r1.segment IS NOT DISTINCT FROM r.segment AND r1.metric = r.metric AND r1.q = r.q - 1
LEFT JOIN reported r4
       ON r4.ticker = r.ticker AND r4.segment IS NOT DISTINCT FROM r.segment AND r4.metric = r.metric AND r4.q = r.q - 4
