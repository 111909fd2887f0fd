WITH factors AS (
    SELECT ticker, fiscal_year, fiscal_quarter, segment, q,
           (max(amount) FILTER (metric = 'units_sold'))::DOUBLE AS units,
           (max(amount) FILTER (metric = 'unit_price'))::DOUBLE AS price,
           (max(amount) FILTER (metric = 'fx_rate'))::DOUBLE AS fx
    FROM ${latest_issues}
    WHERE kind = 'reported' AND segment IS NOT NULL
    GROUP BY ALL
)
SELECT a.ticker, a.fiscal_year, a.fiscal_quarter, a.segment,
       (a.units - b.units) * b.price * b.fx / 1e6 AS volume_effect,
       a.units * (a.price - b.price) * b.fx / 1e6 AS price_effect,
       a.units * a.price * (a.fx - b.fx) / 1e6 AS fx_effect,
       (a.units * a.price * a.fx - b.units * b.price * b.fx) / 1e6 AS total_change
FROM factors a
JOIN factors b ON b.ticker = a.ticker AND b.segment = a.segment AND b.q = a.q - 1
WHERE total_change IS NOT NULL
