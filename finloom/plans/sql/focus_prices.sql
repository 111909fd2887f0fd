SELECT * FROM ${finite_prices}
WHERE date IS NOT NULL
  AND company_name IN ('AVQORA', 'BRUXEN', 'CYLVEX', 'DRAVOQ', 'ELZUMI', 'FYNTOQ', 'GORVYX')
