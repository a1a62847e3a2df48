WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
)
SELECT annee, month(seance)::INT AS mois, count(*) AS n_rows, avg(cloture) AS mean_close,
       count(*) OVER (PARTITION BY annee) > 1 AS sufficient
FROM closes
GROUP BY annee, mois
