SELECT company_name, date, filing_id, price_close, fiscal_year, total_revenue, net_income
FROM ${finite_prices}
JOIN filings_wide ON company_name = stock_symbol
