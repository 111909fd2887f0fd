SELECT company_name AS ticker, strftime(date, '%Y-%m-%d') AS date_text,
       '$' || printf('%.2f', price_open) AS open_text, '$' || printf('%.2f', price_close) AS close_text,
       volume::VARCHAR AS volume_text,
       printf('%.2f', pe_trailing) AS pe_trailing_text, printf('%.2f', pe_forward) AS pe_forward_text,
       printf('%.2f', ev_ebitda) AS ev_ebitda_text,
       '$' || market_cap::VARCHAR AS market_cap_text, printf('%.3f', beta) AS beta_text
FROM ${focus_prices}
WHERE date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'
