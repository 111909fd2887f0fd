WITH headed AS (
    SELECT *, try_cast(regexp_extract(line, '^## ([1-6])\)', 1) AS INTEGER) AS heading,
           max(line_no) FILTER (heading IS NOT NULL) OVER so_far AS opened_at,
           last_value(heading IGNORE NULLS) OVER so_far AS opened_by
    FROM ${memo_lines}
    WINDOW so_far AS (PARTITION BY output_id ORDER BY line_no)
), placed AS (
    SELECT *, len(regexp_extract_all(line, '[^[:space:]]+')) AS words,
           if(heading IS NULL AND opened_at = min(opened_at) OVER (PARTITION BY output_id, opened_by), opened_by, 0)
               AS section
    FROM headed
), graded AS (
    SELECT output_id,
           sum(words) BETWEEN 1 AND 800 AS length_ok,
           sum(if(section = 1, words, 0)) BETWEEN 1 AND 120 AS summary_ok,
           coalesce(string_agg(heading, '' ORDER BY line_no), '') = '123456' AS headers_ok,
           count(*) FILTER (section = 2 AND starts_with(line, '|')) >= 3 AS scorecard_ok,
           NOT bool_or(section IN (3, 4, 6) AND regexp_matches(line, '\d') AND NOT regexp_matches(line, citation_form))
               AS citations_ok,
           bool_and(len(regexp_extract_all(line, '\$\d'))
                    = len(regexp_extract_all(line, '\$\d[\d,]*(\.\d+)? (million|billion|per share)'))) AS units_ok,
           bool_or(section = 5 AND line ILIKE '%midpoint%') AS midpoints_ok,
           coalesce(bool_and(starts_with(line, '- ')) FILTER (section = 6 AND words > 0), false) AS flags_ok
    FROM placed
    GROUP BY output_id
)
SELECT *, length_ok AND summary_ok AND headers_ok AND scorecard_ok AND citations_ok AND units_ok AND midpoints_ok
          AND flags_ok AS passed
FROM graded
