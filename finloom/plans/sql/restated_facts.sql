-- Every valid issue of a fact, once, with money in USD millions; q counts quarters across years.
WITH scaled AS (
    SELECT DISTINCT *, lower(trim(unit, ' ')) AS tidy_unit,
           CASE WHEN tidy_unit = 'usd' THEN 0.000001 WHEN tidy_unit = 'usd_thousands' THEN 0.001
                WHEN tidy_unit = 'usd_billions' THEN 1000
                WHEN tidy_unit IN ('usd_millions', 'per_share', 'percent', 'count', 'local', 'rate') THEN 1
           END::DECIMAL(19, 6) AS factor
    FROM earnings_facts
    WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL AND kind IS NOT NULL AND metric IS NOT NULL
      AND fiscal_quarter BETWEEN 1 AND 4
)
SELECT ticker, fiscal_year, fiscal_quarter, kind, segment, metric, fact_id,
       round(amount * factor, 4)::DECIMAL(22, 4) AS amount,
       round(low_amount * factor, 4)::DECIMAL(22, 4) AS low_amount,
       round(high_amount * factor, 4)::DECIMAL(22, 4) AS high_amount,
       CASE WHEN factor IS NULL THEN NULL WHEN tidy_unit LIKE 'usd%' THEN 'usd_millions' ELSE tidy_unit END AS unit,
       issued_on, fiscal_year * 4 + fiscal_quarter AS q
FROM scaled
