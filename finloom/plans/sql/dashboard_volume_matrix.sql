SELECT * FROM (SELECT date, lower(company_name) AS ticker, volume FROM ${focus_prices})
PIVOT (max(volume) FOR ticker IN ('avqora', 'bruxen', 'cylvex', 'dravoq', 'elzumi', 'fyntoq', 'gorvyx'))
