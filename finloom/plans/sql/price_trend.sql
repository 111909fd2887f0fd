SELECT company_name, date, row_number() OVER (PARTITION BY company_name ORDER BY date)::INTEGER AS day_no,
       price_close
FROM ${dated_closes}
WHERE date > as_of - INTERVAL 12 MONTH
