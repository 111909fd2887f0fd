-- The live budget lines at the cutoff ('old') and after all revisions ('new').
WITH known AS (
    SELECT *, 'old' AS state FROM budget_revisions WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT *, 'new' FROM budget_revisions
)
SELECT state, cost_center, account, period, delivery_id, version_no, budget_amount, actual_amount
FROM known
QUALIFY is_deleted IS NOT true AND row_number() OVER (
    PARTITION BY state, cost_center, account, period
    ORDER BY version_no DESC NULLS LAST, received_at DESC, delivery_id DESC) = 1
