WITH months AS (
    SELECT company_name, date_trunc('month', date)::DATE AS month_start, arg_max(price_close, date) AS last_close
    FROM ${dated_closes}
    GROUP BY ALL
), changes AS (
    SELECT m.company_name, m.month_start, m.last_close / earlier.last_close - 1 AS change
    FROM months m
    JOIN months earlier
      ON earlier.company_name = m.company_name AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
    WHERE earlier.last_close <> 0
), tickers AS (
    SELECT company_name, count(*)::INTEGER AS return_months,
           count(*) FILTER (change > 0) / count(*) AS positive_share, stddev_samp(change) AS return_stddev,
           first(month_start ORDER BY change DESC, month_start) AS best_month, max(change) AS best_return
    FROM changes
    GROUP BY company_name
)
SELECT *, row_number() OVER (ORDER BY positive_share DESC, return_stddev NULLS LAST, company_name)
          AS consistency_rank
FROM tickers
