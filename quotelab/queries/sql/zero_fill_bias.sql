WITH closes AS (
    SELECT year(seance)::INT AS annee, CASE WHEN isfinite(cloture) THEN cloture END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
)
SELECT annee, count(*) AS n_rows, count(*) - count(cloture) AS n_missing,
       avg(coalesce(cloture, 0)) AS mean_filled, avg(cloture) AS mean_observed,
       median(coalesce(cloture, 0)) AS median_filled, median(cloture) AS median_observed
FROM closes
GROUP BY annee
