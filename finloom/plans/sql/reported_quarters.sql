SELECT *
FROM (SELECT ticker, fiscal_year, fiscal_quarter, q, metric, amount FROM ${latest_issues}
      WHERE kind = 'reported' AND segment IS NULL)
PIVOT (max(amount) FOR metric IN (
    'revenue', 'gross_margin', 'free_cash_flow', 'operating_income', 'net_income', 'cogs', 'inventory',
    'receivables', 'bookings', 'backlog', 'users', 'capacity_used', 'capacity_total'))
