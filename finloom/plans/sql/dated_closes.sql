SELECT company_name, date, price_close, (SELECT max(date) FROM ticker_prices) AS as_of
FROM ticker_prices
WHERE date IS NOT NULL AND isfinite(price_close)
