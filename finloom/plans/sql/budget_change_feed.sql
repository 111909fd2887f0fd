SELECT cost_center, account, period,
       CASE WHEN count(*) OVER (PARTITION BY cost_center, account, period) = 1
            THEN if(state = 'new', 'insert', 'delete')
            ELSE if(state = 'new', 'update_after', 'update_before') END AS change_type,
       budget_amount, actual_amount
FROM ${budget_states}
QUALIFY count(*) OVER (PARTITION BY cost_center, account, period, budget_amount, actual_amount) = 1
