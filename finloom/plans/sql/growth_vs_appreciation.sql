WITH revenue AS (
    SELECT ticker, fiscal_year, total_revenue FROM ${company_filings}
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY filed_on DESC NULLS LAST, filing_id DESC) = 1
), closes AS (
    SELECT company_name AS ticker, year(date) AS fiscal_year, arg_max(price_close, date) AS year_end_close
    FROM ${dated_closes}
    GROUP BY ALL
)
SELECT r.ticker, r.fiscal_year, r.total_revenue, c.year_end_close,
       (r.total_revenue - r0.total_revenue) / nullif(abs(r0.total_revenue), 0) AS revenue_growth,
       (c.year_end_close - c0.year_end_close) / nullif(abs(c0.year_end_close), 0) AS price_appreciation,
       price_appreciation - revenue_growth AS growth_gap
FROM revenue r
JOIN closes c ON c.ticker = r.ticker AND c.fiscal_year = r.fiscal_year
LEFT JOIN revenue r0 ON r0.ticker = r.ticker AND r0.fiscal_year = r.fiscal_year - 1
LEFT JOIN closes c0 ON c0.ticker = r.ticker AND c0.fiscal_year = r.fiscal_year - 1
WHERE r.total_revenue IS NOT NULL
