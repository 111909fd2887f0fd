SELECT output_id, doc_id, memo, unnest(string_split(memo, chr(10))) AS line,
       generate_subscripts(string_split(memo, chr(10)), 1) AS line_no,
       '\[[A-Za-z ]+, \d\d:\d\d:\d\d\]' AS citation_form
FROM (SELECT *, coalesce(response, '') AS memo FROM agent_outputs WHERE kind = 'memo')
