WITH newest AS (
    SELECT *
    FROM quote_feed
    WHERE seance IS NOT NULL AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seance, code ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT year(seance)::INT AS annee, month(seance)::INT AS mois, count(*) AS n_quotes,
       avg(CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END) AS mean_close
FROM newest
GROUP BY annee, mois
