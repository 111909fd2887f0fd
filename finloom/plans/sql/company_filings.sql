SELECT ticker, f.* FROM filings_wide f JOIN ${resolve_tickers} USING (filing_id) WHERE status = 'resolved'
