WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, code))::INT AS place, code, count(*) AS n_rows
FROM closes
WHERE code IS NOT NULL
GROUP BY code
QUALIFY place <= 20
