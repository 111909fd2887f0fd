SELECT company_name,
       row_number() OVER (PARTITION BY company_name ORDER BY date DESC NULLS LAST)::INTEGER AS recency,
       date, price_close
FROM ${finite_prices}
QUALIFY recency <= 5
