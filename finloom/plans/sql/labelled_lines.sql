-- Lines split at their first colon, with each value read as an integer and as money in USD millions.
WITH split AS (
    SELECT doc_id, doc_type, line_no,
           regexp_replace(line[:strpos(line, ':') - 1], '^[[:space:]]+|[[:space:]]+$', '', 'g') AS label,
           regexp_replace(line[strpos(line, ':') + 1:], '^[[:space:]]+|[[:space:]]+$', '', 'g') AS written
    FROM ${document_lines}
    WHERE contains(line, ':')
)
SELECT *, regexp_full_match(written, '\d[\d,]*') AS is_integer,
       regexp_full_match(lower(written), '-?\$?\d[\d,]*(\.\d+)?( (thousand|million|billion))?') AS is_money,
       CASE WHEN is_money THEN try_cast(round(
            try_cast(regexp_replace(written, '[^-0-9.]', '', 'g') AS DECIMAL(29, 9))
            * CASE WHEN written ILIKE '%thousand' THEN 0.001 WHEN written ILIKE '%billion' THEN 1000 ELSE 1 END, 2)
            AS DECIMAL(18, 2)) END AS money
FROM split
