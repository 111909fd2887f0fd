WITH claims AS (
    SELECT output_id, doc_id, unnest(regexp_extract_all(line, citation_form)) AS citation,
           regexp_extract_all(regexp_replace(line, citation_form, ' ', 'g'), '\d+([.,]\d+)*') AS claimed
    FROM ${memo_lines}
), spoken AS (
    SELECT doc_id, citation,
           regexp_extract_all(string_agg(regexp_replace(remark, '\[[A-Za-z ]+, \d\d:\d\d:\d\d\]', ' ', 'g'), ' '),
                              '\d+([.,]\d+)*') AS said
    FROM ${call_remarks}
    GROUP BY ALL
)
SELECT output_id, count(c.citation)::INTEGER AS citations, count(said)::INTEGER AS found_citations,
       (count(*) FILTER (list_has_all([replace(f, ',', '') FOR f IN said], [replace(f, ',', '') FOR f IN claimed])))
           ::INTEGER AS supported_citations,
       citations > 0 AND supported_citations = citations AS grounded
FROM agent_outputs
LEFT JOIN claims c USING (output_id)
LEFT JOIN spoken s ON s.doc_id = c.doc_id AND s.citation = c.citation
WHERE kind = 'memo'
GROUP BY output_id
