SELECT * EXCLUDE (bar_time, fetched_at) FROM ${downloaded_prices}
