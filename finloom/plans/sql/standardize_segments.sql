SELECT line_id, business_segment, coalesce(standard_segment, business_segment) AS segment,
       standard_segment IS NOT NULL AS recognized
FROM ${pnl_readings}
