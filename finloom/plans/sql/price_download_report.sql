SELECT ticker, fetched_at, count(*) AS bars, count(date) AS dated_bars,
       count(*) FILTER (date >= DATE '2022-01-01' AND date < DATE '2025-12-31') AS loaded_bars,
       CASE WHEN dated_bars = 0 THEN 'failed' WHEN loaded_bars = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT *, try_cast(regexp_extract(bar_time, '^\d{4}-\d\d-\d\d') AS DATE) AS date FROM feed_bars)
GROUP BY ticker, fetched_at
