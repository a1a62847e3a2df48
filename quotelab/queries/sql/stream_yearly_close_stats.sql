WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM (SELECT DISTINCT * FROM quote_feed)
    WHERE seance IS NOT NULL
)
SELECT annee, count(*) AS n_rows, avg(cloture) AS mean_close, stddev_samp(cloture) AS std_close,
       min(cloture) AS min_close, max(cloture) AS max_close
FROM closes
GROUP BY annee
