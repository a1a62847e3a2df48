WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM (SELECT DISTINCT * FROM quote_feed)
    WHERE seance IS NOT NULL
)
SELECT annee,
       (row_number() OVER (PARTITION BY annee ORDER BY round(avg(cloture), 9) DESC, code))::INT AS place,
       code, avg(cloture) AS mean_close
FROM closes
GROUP BY annee, code
QUALIFY place <= 10
