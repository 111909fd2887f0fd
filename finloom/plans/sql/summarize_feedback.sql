WITH votes AS (
    SELECT output_id, lower(trim(entry.rating, ' ')) AS vote, trim(entry.correction, ' ') AS correction
    FROM (SELECT output_id, unnest(ratings) AS entry, generate_subscripts(ratings, 1) AS place FROM agent_outputs)
    WHERE vote IN ('good', 'bad')
    QUALIFY entry.reviewer IS NULL OR place = max(place) OVER (PARTITION BY output_id, entry.reviewer)
)
SELECT agent, count(DISTINCT output_id) AS answers,
       count(DISTINCT output_id) FILTER (vote IS NOT NULL) AS labelled_answers,
       count(*) FILTER (vote = 'good') AS good_votes, count(*) FILTER (vote = 'bad') AS bad_votes,
       count(*) FILTER (correction <> '') AS corrections, labelled_answers >= 20 AS ready_to_tune
FROM agent_outputs LEFT JOIN votes USING (output_id)
WHERE kind = 'answer'
GROUP BY agent
