-- Every line of every document, with the section that it lies in.
WITH lines AS (
    SELECT doc_id, doc_type, unnest(all_lines) AS line, generate_subscripts(all_lines, 1)::INTEGER AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS all_lines FROM parsed_docs)
)
SELECT *, starts_with(line, '## ') AS is_heading, count(*) FILTER (is_heading) OVER so_far AS section_no,
       last_value(if(is_heading, regexp_replace(line[4:], '^[[:space:]]+|[[:space:]]+$', '', 'g'), NULL)
                  IGNORE NULLS) OVER so_far AS section
FROM lines
WINDOW so_far AS (PARTITION BY doc_id ORDER BY line_no)
