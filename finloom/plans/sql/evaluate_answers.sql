WITH sets AS (
    SELECT output_id, question_id,
           list_distinct(regexp_extract_all(lower(coalesce(response, '')), '[\pL\pN]+')) AS said,
           list_distinct(regexp_extract_all(lower(coalesce(array_to_string(passages, ' '), '')), '[\pL\pN]+')) AS shown,
           list_distinct(regexp_extract_all(lower(coalesce(expected_answer, '')), '[\pL\pN]+')) AS expected
    FROM agent_outputs LEFT JOIN questions USING (question_id)
    WHERE kind = 'answer'
), scores AS (
    SELECT output_id, question_id, len(list_intersect(said, shown)) / greatest(len(said), 1) AS groundedness,
           if(len(expected) = 0, NULL, 2 * len(list_intersect(said, expected)) / (len(said) + len(expected)))
               AS correctness
    FROM sets
)
SELECT *, if(correctness IS NULL, NULL, groundedness >= 0.8 AND correctness >= 0.5) AS passed FROM scores
