SELECT ticker, unnest(list_concat([ticker, display_name], aliases)) AS name FROM companies
