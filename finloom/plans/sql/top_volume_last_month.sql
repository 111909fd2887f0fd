SELECT company_name, date_trunc('month', date)::DATE AS month_start, sum(volume)::BIGINT AS total_volume
FROM ticker_prices
WHERE volume IS NOT NULL
  AND date_trunc('month', date) = (SELECT date_trunc('month', max(date)) - INTERVAL 1 MONTH FROM ticker_prices)
GROUP BY ALL
ORDER BY total_volume DESC, company_name
LIMIT 1
