WITH needs AS (
    SELECT question_id,
           contains(coalesce(question, ''), '%') OR len([t FOR t IN terms IF regexp_full_match(t, '\d{4}')]) > 0
               OR list_has_any(terms, ['price', 'prices', 'close', 'volume', 'revenue', 'income', 'debt', 'metrics',
                                       'highest', 'average']) AS wants_figures,
           list_has_any(terms, ['management', 'risk', 'risks', 'summarize', 'guidance', 'call', 'priorities',
                                'commentary']) AS wants_documents
    FROM ${question_terms}
)
SELECT *, CASE WHEN wants_figures = wants_documents THEN 'both' WHEN wants_figures THEN 'quantitative'
               ELSE 'qualitative' END AS route
FROM needs
