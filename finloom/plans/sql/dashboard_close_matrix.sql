SELECT * FROM (SELECT date, lower(company_name) AS ticker, price_close FROM ${focus_prices})
PIVOT (max(price_close) FOR ticker IN ('avqora', 'bruxen', 'cylvex', 'dravoq', 'elzumi', 'fyntoq', 'gorvyx'))
