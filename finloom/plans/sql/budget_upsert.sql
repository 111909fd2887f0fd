SELECT * EXCLUDE (state),
       CASE WHEN count(*) OVER line = 1 THEN 'inserted'
            WHEN min(delivery_id) OVER line = max(delivery_id) OVER line THEN 'kept' ELSE 'updated' END AS outcome
FROM ${budget_states}
WINDOW line AS (PARTITION BY cost_center, account, period)
QUALIFY state = 'new'
