WITH risks AS (
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY line_no)::INTEGER AS place,
           regexp_replace(line[3:], '^[[:space:]]+|[[:space:]]+$', '', 'g') AS risk
    FROM ${document_lines}
    WHERE lower(section) = 'risk factors' AND starts_with(line, '- ')
    QUALIFY place <= 3
)
SELECT ticker, coalesce(place, 0) AS risk_rank, doc_id, risk
FROM ${latest_documents} LEFT JOIN risks USING (doc_id)
WHERE doc_type = '10k'
