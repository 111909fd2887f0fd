SELECT * FROM ${company_filings}
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, filed_on DESC NULLS LAST, filing_id DESC) = 1
