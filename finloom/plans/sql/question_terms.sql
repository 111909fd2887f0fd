SELECT question_id, question, [lower(t) FOR t IN regexp_extract_all(coalesce(question, ''), '[\pL\pN]+')] AS terms
FROM questions
