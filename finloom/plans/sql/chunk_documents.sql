WITH sections AS (
    SELECT doc_id, section_no, section,
           regexp_extract_all(string_agg(line, ' ' ORDER BY line_no), '[^[:space:]]+') AS words
    FROM ${document_lines}
    WHERE NOT is_heading
    GROUP BY ALL
), starts AS (
    SELECT *, unnest(range(0, len(words), 160)) AS start FROM sections
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY section_no, start) - 1)::INTEGER AS chunk_no,
       section, start::INTEGER AS word_offset, len(words[start + 1:start + 200])::INTEGER AS word_count,
       array_to_string(words[start + 1:start + 200], ' ') AS chunk_text
FROM starts
WHERE start = 0 OR start - 160 + 200 < len(words)
