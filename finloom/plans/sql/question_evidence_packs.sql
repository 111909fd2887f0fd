WITH cited AS (
    SELECT question_id, ticker, list(doc_id || ':' || chunk_no ORDER BY hit_rank) AS hits
    FROM ${retrieve_passages} JOIN parsed_docs USING (doc_id)
    GROUP BY ALL
), peaks AS (
    SELECT company_name AS ticker, max(price_close) AS peak FROM ${finite_prices} GROUP BY ALL
), packs AS (
    SELECT question_id, ticker, route,
           if(route = 'qualitative', NULL, peak) AS max_close,
           if(route = 'qualitative', NULL, total_revenue) AS total_revenue,
           if(route = 'qualitative', NULL, long_term_debt) AS long_term_debt,
           if(route = 'quantitative' OR hits IS NULL, [], hits) AS citations
    FROM ${route_questions}
    LEFT JOIN ${company_mentions} USING (question_id)
    LEFT JOIN peaks USING (ticker)
    LEFT JOIN ${latest_filings} USING (ticker)
    LEFT JOIN cited USING (question_id, ticker)
)
SELECT *, list_concat(if(max_close IS NULL, [], ['prices']),
                      if(coalesce(total_revenue, long_term_debt) IS NULL, [], ['filings']),
                      if(len(citations) = 0, [], ['documents'])) AS sources
FROM packs
