WITH current_uploads AS (
    SELECT doc_id, ticker, doc_type FROM parsed_docs
    QUALIFY ticker IS NULL OR fiscal_year IS NULL OR row_number() OVER (
        PARTITION BY ticker, doc_type, fiscal_year, fiscal_quarter ORDER BY ingested_at DESC, doc_id DESC) = 1
)
SELECT doc_id, chunk_no, ticker, doc_type, section, word_count
FROM ${chunk_documents} JOIN current_uploads USING (doc_id)
