SELECT company_name, avg(price_close) AS avg_close, count(*) AS close_days
FROM ${dated_closes}
WHERE year(date) = 2025
GROUP BY company_name
ORDER BY round(avg_close, 9) DESC, company_name
LIMIT 1
