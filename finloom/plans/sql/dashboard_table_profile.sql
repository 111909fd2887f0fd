SELECT company_name, row_number() OVER (ORDER BY company_name) AS row_no,
       (sum(count(*)) OVER ())::BIGINT AS row_count, 10 AS column_count, count(*) OVER () AS ticker_count,
       min(min(date)) OVER () AS min_date, max(max(date)) OVER () AS max_date
FROM ticker_prices
GROUP BY company_name
