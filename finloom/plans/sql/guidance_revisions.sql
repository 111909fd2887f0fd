SELECT *, lag(midpoint) OVER issues AS prior_midpoint, lead(fact_id) OVER issues IS NULL AS is_last
FROM (SELECT *, ((low_amount + high_amount) * 0.5)::DECIMAL(24, 5) AS midpoint FROM ${restated_facts})
WHERE kind = 'guidance' AND segment IS NULL AND midpoint IS NOT NULL
WINDOW issues AS (PARTITION BY ticker, q, metric ORDER BY issued_on NULLS FIRST, fact_id)
