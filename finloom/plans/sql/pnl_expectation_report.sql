WITH passes AS (
    SELECT count(*) AS total, count(revenue_amount) AS valid_revenue, count(amount) AS readable_money,
           count(standard_segment) AS known_segment,
           count(*) FILTER (regexp_full_match(period, '\d{4}-Q[1-4]')) AS valid_period, count(line_id) AS has_line_id
    FROM ${pnl_readings}
)
SELECT rule_name, passed_rows, total - passed_rows AS failed_rows, failed_rows / nullif(total, 0) AS failed_share
FROM (UNPIVOT passes ON COLUMNS(* EXCLUDE (total)) INTO NAME rule_name VALUE passed_rows)
