SELECT row_number() OVER (ORDER BY date, company_name) AS row_no, *
FROM ${finite_prices}
WHERE date IS NOT NULL
