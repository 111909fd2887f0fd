SELECT row_number() OVER (ORDER BY date NULLS FIRST, company_name)::INTEGER AS row_no, *
FROM ${finite_prices}
QUALIFY row_no <= 10
