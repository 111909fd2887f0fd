SELECT filing_id, stock_symbol, if(count(DISTINCT n.ticker) = 1, min(n.ticker), NULL) AS ticker,
       CASE count(DISTINCT n.ticker) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status
FROM filings_wide
LEFT JOIN ${company_names} n ON lower(trim(name, ' ')) = nullif(lower(trim(stock_symbol, ' ')), '')
GROUP BY filing_id, stock_symbol
