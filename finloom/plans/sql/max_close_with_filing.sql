SELECT company_name,
       max(price_close) FILTER (company_name IN (SELECT stock_symbol FROM filings_wide)) AS max_close_price
FROM ${finite_prices}
GROUP BY company_name
