WITH found AS (
    SELECT *, regexp_extract_all(lower(remark), 'expect (revenue|capex|eps) of '
               || '\$\d[\d,]*(\.\d+)?( [mb]illion)? to \$\d[\d,]*(\.\d+)?( [mb]illion)?') AS phrases
    FROM ${call_remarks}
    WHERE doc_type = 'call_transcripts'
), parts AS (
    SELECT *, regexp_extract_all(replace(phrase, ',', ''), '[\d.]+')::DOUBLE[] AS numbers,
           regexp_extract_all(phrase, '[mb]illion') AS units,
           numbers[1] * if(units[1] = 'billion', 1000, 1) AS a, numbers[2] * if(units[-1] = 'billion', 1000, 1) AS b
    FROM (SELECT *, unnest(phrases) AS phrase, generate_subscripts(phrases, 1)::INTEGER AS range_no FROM found)
)
SELECT doc_id, line_no, range_no, citation, split_part(phrase, ' ', 2) AS metric,
       least(a, b) AS range_low, greatest(a, b) AS range_high, (a + b) / 2 AS midpoint
FROM parts
