SELECT cost_center, period, count(*) AS live_lines,
       coalesce(sum(budget_amount), 0)::DECIMAL(28, 2) AS total_budget,
       coalesce(sum(actual_amount), 0)::DECIMAL(28, 2) AS total_actual,
       total_actual - total_budget AS over_budget
FROM ${stream_budget_upsert}
GROUP BY cost_center, period
