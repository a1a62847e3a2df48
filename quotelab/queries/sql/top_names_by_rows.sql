SELECT (row_number() OVER (ORDER BY count(*) DESC, valeur))::INT AS place, valeur, count(*) AS n_rows
FROM daily_quotes
WHERE valeur IS NOT NULL
GROUP BY valeur
QUALIFY place <= 10
