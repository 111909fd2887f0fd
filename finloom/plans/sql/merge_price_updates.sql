WITH updates AS (
    SELECT * EXCLUDE (bar_time, fetched_at) FROM ${downloaded_prices}
    QUALIFY row_number() OVER (PARTITION BY company_name, date ORDER BY fetched_at DESC, bar_time DESC) = 1
), sides AS (
    SELECT *, true AS is_update FROM updates
    UNION ALL
    SELECT *, false FROM ${finite_prices}
)
SELECT * EXCLUDE (is_update),
       CASE WHEN count(*) OVER (PARTITION BY company_name, date) = 2 THEN 'replaced'
            WHEN is_update THEN 'inserted' ELSE 'kept' END AS outcome
FROM sides
QUALIFY row_number() OVER (PARTITION BY company_name, date ORDER BY is_update DESC) = 1
