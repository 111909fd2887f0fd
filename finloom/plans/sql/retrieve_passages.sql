WITH mentions AS ${company_mentions}, asked AS (
    SELECT *, sum(n * n) OVER (PARTITION BY question_id) AS squares
    FROM (SELECT *, count(*) AS n FROM (SELECT question_id, unnest(terms) AS term FROM ${question_terms}) GROUP BY ALL)
), chunk_terms AS (
    SELECT ticker, doc_id, doc_type, section, chunk_no,
           lower(unnest(regexp_extract_all(chunk_text, '[\pL\pN]+'))) AS term
    FROM ${chunk_documents} JOIN ${latest_documents} USING (doc_id)
), held AS (
    SELECT *, sum(n * n) OVER (PARTITION BY doc_id, chunk_no) AS squares
    FROM (SELECT *, count(*) AS n FROM chunk_terms GROUP BY ALL)
), scored AS (
    SELECT question_id, doc_id, doc_type, section, chunk_no,
           round(sum(asked.n * held.n) / sqrt(max(asked.squares * held.squares)), 6) AS score
    FROM mentions JOIN asked USING (question_id) JOIN held USING (ticker, term)
    GROUP BY ALL
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id, chunk_no) AS place
    FROM scored WHERE score >= 0.1
    QUALIFY place <= 5
)
SELECT question_id, coalesce(place, 0)::INTEGER AS hit_rank,
       CASE WHEN place IS NOT NULL THEN 'found'
            WHEN question_id IN (SELECT question_id FROM mentions) THEN 'not_found' ELSE 'out_of_scope' END AS status,
       doc_id, doc_type, section, chunk_no, score
FROM questions LEFT JOIN hits USING (question_id)
