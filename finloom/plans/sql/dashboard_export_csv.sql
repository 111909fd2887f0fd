SELECT row_number() OVER (ORDER BY volume DESC NULLS LAST, date, company_name) AS row_no, *
FROM ${finite_prices}
WHERE date BETWEEN DATE '2023-01-03' AND DATE '2025-06-30'
