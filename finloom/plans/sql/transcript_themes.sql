WITH cues AS (
    SELECT theme, unnest(terms) AS term
    FROM (VALUES ('growth', ['growth']),
                 ('headwinds', ['demand', 'competition', 'pricing', 'supply', 'regulation']),
                 ('cost_capex', ['cost', 'opex', 'capex']),
                 ('capital_allocation', ['buyback', 'buybacks', 'dividend', 'dividends', 'debt'])) t(theme, terms)
)
SELECT DISTINCT doc_id, line_no, theme, citation, remark
FROM (SELECT *, lower(unnest(regexp_extract_all(remark, '[\pL\pN]+'))) AS term FROM ${call_remarks})
JOIN cues USING (term)
WHERE doc_type = 'call_transcripts'
