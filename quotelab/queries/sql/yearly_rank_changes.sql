WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
), ranked AS (
    SELECT annee,
           (row_number() OVER (PARTITION BY annee ORDER BY round(avg(cloture), 9) DESC, code))::INT AS place,
           code, avg(cloture) AS mean_close
    FROM closes
    GROUP BY annee, code
)
SELECT r.annee, r.code, r.mean_close, r.place, p.place AS previous_place, p.place - r.place AS places_gained
FROM ranked r
LEFT JOIN ranked p ON p.code = r.code AND p.annee = r.annee - 1
