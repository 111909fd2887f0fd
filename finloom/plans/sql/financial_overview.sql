SELECT ticker, filing_id, fiscal_year, total_revenue, net_income, long_term_debt, cash_and_cash_equivalents,
       (long_term_debt::DECIMAL(19, 2) - cash_and_cash_equivalents)::DECIMAL(19, 2) AS net_debt,
       long_term_debt / nullif(cash_and_cash_equivalents, 0) AS debt_to_cash,
       avg(net_income) OVER () AS avg_net_income
FROM ${latest_filings}
