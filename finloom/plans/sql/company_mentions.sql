WITH phrases AS (
    SELECT ticker, lower(array_to_string(regexp_extract_all(name, '[\pL\pN]+'), ' ')) AS phrase FROM ${company_names}
), wordings AS (
    SELECT question_id, ' ' || array_to_string(terms, ' ') || ' ' AS wording FROM ${question_terms}
)
SELECT DISTINCT question_id, ticker
FROM wordings JOIN phrases ON contains(wording, ' ' || phrase || ' ')
WHERE phrase <> ''
