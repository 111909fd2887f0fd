WITH shares AS (
    SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY ticker, q), 0) AS revenue_share
    FROM ${latest_issues}
    WHERE kind = 'reported' AND metric = 'revenue' AND segment IS NOT NULL AND amount IS NOT NULL
)
SELECT s.ticker, s.fiscal_year, s.fiscal_quarter, s.segment, s.amount AS revenue, s.revenue_share,
       (s.amount - s1.amount) / nullif(abs(s1.amount), 0) AS qoq,
       (s.amount - s4.amount) / nullif(abs(s4.amount), 0) AS yoy,
       100 * (s.revenue_share - s1.revenue_share) AS shift_qoq,
       100 * (s.revenue_share - s4.revenue_share) AS shift_yoy
FROM shares s
LEFT JOIN shares s1 ON s1.ticker = s.ticker AND s1.segment = s.segment AND s1.q = s.q - 1
LEFT JOIN shares s4 ON s4.ticker = s.ticker AND s4.segment = s.segment AND s4.q = s.q - 4
