SELECT year(seance)::INT AS annee, count(*) AS n_rows, 100e0 * n_rows / sum(n_rows) OVER () AS pct,
       min(annee) OVER () AS first_year, max(annee) OVER () AS last_year
FROM daily_quotes
WHERE seance IS NOT NULL
GROUP BY annee
