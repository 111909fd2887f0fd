WITH firsts AS (
    SELECT doc_id, lower(label) AS name, written, is_integer, money FROM ${labelled_lines}
    QUALIFY row_number() OVER (PARTITION BY doc_id, name ORDER BY line_no) = 1
)
SELECT doc_id,
       max(written) FILTER (name = 'trading symbol' AND written <> '') AS stock_symbol,
       (max(written) FILTER (name = 'fiscal year' AND regexp_full_match(written, '\d{4}')))::INTEGER AS fiscal_year,
       max(money) FILTER (name = 'total revenue') AS total_revenue,
       max(money) FILTER (name = 'net income') AS net_income,
       max(money) FILTER (name = 'total assets') AS total_assets,
       max(money) FILTER (name = 'long-term debt') AS long_term_debt,
       max(money) FILTER (name = 'cash and cash equivalents') AS cash_and_cash_equivalents,
       max(money) FILTER (name = 'research and development') AS r_and_d_expense,
       try_cast(replace(max(written) FILTER (name = 'employees' AND is_integer), ',', '') AS BIGINT) AS total_employees
FROM parsed_docs LEFT JOIN firsts USING (doc_id)
WHERE doc_type = '10k'
GROUP BY doc_id
