-- Adding 0 times the other part voids a quarter in which that part is missing.
SELECT ticker, fiscal_year,
       1e6 * sum(revenue + 0 * users) / nullif(sum(users + 0 * revenue), 0) AS arpu,
       sum(capacity_used + 0 * capacity_total) / nullif(sum(capacity_total + 0 * capacity_used), 0) AS utilization,
       sum(bookings + 0 * backlog) / nullif(sum(backlog + 0 * bookings), 0) AS bookings_to_backlog,
       91 * sum(inventory + 0 * cogs) / nullif(sum(cogs + 0 * inventory), 0) AS inventory_days
FROM ${reported_quarters}
GROUP BY ticker, fiscal_year
