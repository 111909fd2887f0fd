SELECT question_id, count(ticker) > 0 AS in_scope,
       coalesce(list(ticker ORDER BY ticker) FILTER (ticker IS NOT NULL), []) AS tickers
FROM questions LEFT JOIN ${company_mentions} USING (question_id)
GROUP BY question_id
