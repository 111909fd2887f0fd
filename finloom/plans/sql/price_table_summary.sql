-- Closes go through their decimal text, so that 1.005 rounds up.
SELECT company_name, min(date) AS earliest_date, max(date) AS latest_date, count(*) AS trading_days,
       round(min(exact_close), 2)::DOUBLE AS min_close,
       round(max(exact_close), 2)::DOUBLE AS max_close,
       round(avg(exact_close)::DECIMAL(28, 10), 2)::DOUBLE AS avg_close,
       row_number() OVER (ORDER BY company_name) AS row_no
FROM (SELECT *, price_close::VARCHAR::DECIMAL(28, 12) AS exact_close FROM ${finite_prices})
GROUP BY company_name
