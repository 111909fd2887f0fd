WITH votes AS (
    SELECT doc_type, regexp_replace(lower(label), '[ -]+', '_', 'g') AS field_name,
           CASE WHEN is_integer THEN 'integer' WHEN is_money THEN 'money' ELSE 'string' END AS vote
    FROM ${labelled_lines}
    WHERE regexp_full_match(label, '[A-Za-z][A-Za-z -]*') AND written <> ''
    QUALIFY row_number() OVER (PARTITION BY doc_id, field_name ORDER BY line_no) = 1
)
SELECT doc_type, field_name, first(vote ORDER BY voters DESC, vote) AS field_type,
       sum(voters)::BIGINT AS doc_count, doc_count / documents AS doc_share
FROM (SELECT *, count(*) AS voters FROM votes GROUP BY ALL)
JOIN (SELECT doc_type, count(*) AS documents FROM parsed_docs GROUP BY ALL) USING (doc_type)
GROUP BY doc_type, field_name, documents
HAVING 5 * doc_count >= documents
