WITH latest AS (
    SELECT company_name, max(date) AS latest_date,
           arg_max(price_close, date) AS price_close, arg_max(price_open, date) AS price_open
    FROM ${finite_prices}
    WHERE date IS NOT NULL
    GROUP BY company_name
)
SELECT *, price_close - price_open AS day_change,
       '$' || format('{:,.2f}', price_close) AS close_label,
       printf('%+.2f (day)', price_close - price_open) AS change_label
FROM latest
