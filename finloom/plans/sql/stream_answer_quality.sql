SELECT agent, make_timestamp(epoch_us(created_at))::DATE AS answer_date, count(*) AS answers,
       count(passed) AS graded, count(*) FILTER (passed) AS passes,
       avg(groundedness) AS avg_groundedness, avg(correctness) AS avg_correctness
FROM ${evaluate_answers} JOIN agent_outputs USING (output_id)
GROUP BY ALL
