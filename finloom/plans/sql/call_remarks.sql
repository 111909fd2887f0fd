SELECT doc_id, line_no, regexp_extract(line, '^\[[A-Za-z ]+, \d\d:\d\d:\d\d\]') AS citation,
       regexp_replace(line[length(citation) + 1:], '^[[:space:]]+|[[:space:]]+$', '', 'g') AS remark, doc_type
FROM ${document_lines}
WHERE citation <> ''
