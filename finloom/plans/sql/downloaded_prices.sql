-- Vendor bars as price rows, still with the download that they came from.
SELECT date, ticker AS company_name,
       if(isfinite(open_px), round_even(open_px * 10000, 0) / 10000, NULL) AS price_open,
       if(isfinite(close_px), round_even(close_px * 10000, 0) / 10000, NULL) AS price_close,
       if(volume = floor(volume), try_cast(volume AS BIGINT), NULL) AS volume,
       if(isfinite(trailing_pe), trailing_pe, NULL) AS pe_trailing,
       if(isfinite(forward_pe), forward_pe, NULL) AS pe_forward,
       if(isfinite(enterprise_to_ebitda), enterprise_to_ebitda, NULL) AS ev_ebitda,
       market_cap,
       if(isfinite(beta), beta, NULL) AS beta,
       bar_time, fetched_at
FROM (SELECT *, try_cast(regexp_extract(bar_time, '^\d{4}-\d\d-\d\d') AS DATE) AS date FROM feed_bars)
LEFT JOIN companies USING (ticker)
WHERE date >= DATE '2022-01-01' AND date < DATE '2025-12-31'
