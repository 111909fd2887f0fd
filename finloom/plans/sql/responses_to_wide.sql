WITH objects AS (
    SELECT output_id, if(json_valid(response) AND regexp_matches(response, '^\s*\{'), response, NULL) AS body
    FROM agent_outputs
    WHERE kind = 'extraction'
), members AS (
    SELECT *, json_type(body, name) AS form, body ->> name AS written,
           if(form IN ('BIGINT', 'UBIGINT'), try_cast(written AS BIGINT), NULL) AS whole,
           if(form IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(written AS DECIMAL(18, 2)), NULL) AS money
    FROM (SELECT *, unnest(list_append(json_keys(body), 'stock_symbol')) AS name FROM objects)
)
SELECT output_id, bool_or(body IS NOT NULL) AS parsed,
       max(written) FILTER (name = 'stock_symbol' AND form = 'VARCHAR') AS stock_symbol,
       try_cast(max(whole) FILTER (name = 'fiscal_year') AS INTEGER) AS fiscal_year,
       max(money) FILTER (name = 'total_revenue') AS total_revenue,
       max(money) FILTER (name = 'net_income') AS net_income,
       max(money) FILTER (name = 'total_assets') AS total_assets,
       max(money) FILTER (name = 'long_term_debt') AS long_term_debt,
       max(money) FILTER (name = 'cash_and_cash_equivalents') AS cash_and_cash_equivalents,
       max(money) FILTER (name = 'r_and_d_expense') AS r_and_d_expense,
       max(whole) FILTER (name = 'total_employees') AS total_employees
FROM members
GROUP BY output_id
