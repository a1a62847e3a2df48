WITH closes AS (
    SELECT seance, code, valeur, CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
)
SELECT (row_number() OVER (ORDER BY round(avg(cloture), 9) DESC, code))::INT AS place, code,
       avg(cloture) AS mean_close
FROM closes
WHERE code <> ''
GROUP BY code
QUALIFY place <= 10
