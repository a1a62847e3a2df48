WITH closes AS (
    SELECT seance, code, valeur, CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
)
SELECT (row_number() OVER (ORDER BY round(avg(cloture), 9) DESC, valeur))::INT AS place, valeur,
       avg(cloture) AS mean_close
FROM closes
WHERE valeur <> ''
GROUP BY valeur
QUALIFY place <= 10
