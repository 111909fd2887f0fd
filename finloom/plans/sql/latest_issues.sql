SELECT * FROM ${restated_facts}
QUALIFY row_number() OVER (
    PARTITION BY ticker, q, kind, segment, metric ORDER BY issued_on DESC NULLS LAST, fact_id DESC) = 1
