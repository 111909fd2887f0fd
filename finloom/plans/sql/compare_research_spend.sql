SELECT ticker, filing_id, fiscal_year, r_and_d_expense,
       r_and_d_expense / nullif(total_revenue, 0) AS share_of_revenue,
       if(r_and_d_expense IS NULL, NULL, rank() OVER (ORDER BY r_and_d_expense DESC NULLS LAST)) AS spend_rank
FROM ${latest_filings}
