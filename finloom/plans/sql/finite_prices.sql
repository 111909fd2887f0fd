-- The price table without its void column, and with NaN and infinities as null.
SELECT date, company_name,
       if(isfinite(price_open), price_open, NULL) AS price_open,
       if(isfinite(price_close), price_close, NULL) AS price_close,
       volume,
       if(isfinite(pe_trailing), pe_trailing, NULL) AS pe_trailing,
       if(isfinite(pe_forward), pe_forward, NULL) AS pe_forward,
       if(isfinite(ev_ebitda), ev_ebitda, NULL) AS ev_ebitda,
       market_cap,
       if(isfinite(beta), beta, NULL) AS beta
FROM ticker_prices
