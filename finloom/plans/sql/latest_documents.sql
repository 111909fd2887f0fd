SELECT ticker, doc_type, doc_id, fiscal_year, fiscal_quarter, count(*) OVER (PARTITION BY ticker, doc_type) AS doc_count
FROM parsed_docs
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, doc_type
    ORDER BY fiscal_year DESC NULLS LAST, fiscal_quarter DESC NULLS LAST, ingested_at DESC, doc_id DESC) = 1
