WITH closes AS ${dated_closes}, spans AS (
    SELECT *, 'all_time' AS span FROM closes
    UNION ALL SELECT *, 'year_2024' FROM closes WHERE year(date) = 2024
    UNION ALL SELECT *, 'past_12_months' FROM closes WHERE date > as_of - INTERVAL 12 MONTH
)
SELECT company_name, span, price_close AS peak_close, date AS peak_date
FROM spans
QUALIFY row_number() OVER (PARTITION BY company_name, span ORDER BY price_close DESC, date) = 1
