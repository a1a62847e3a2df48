WITH quotes AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(ouverture) THEN ouverture END AS ouverture,
        CASE WHEN isfinite(cloture) THEN cloture END AS cloture,
        CASE WHEN isfinite(plus_bas) THEN plus_bas END AS plus_bas,
        CASE WHEN isfinite(plus_haut) THEN plus_haut END AS plus_haut,
        CASE WHEN isfinite(capitaux) THEN capitaux END AS capitaux
    )
    FROM daily_quotes
)
SELECT seance, regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code, count(*) AS n_rows,
       count(DISTINCT (ouverture, cloture, plus_bas, plus_haut, quantite_negociee, nb_transaction, capitaux))
           AS n_versions,
       min(cloture) AS min_close, max(cloture) AS max_close
FROM quotes
WHERE seance IS NOT NULL AND code IS NOT NULL
GROUP BY 1, 2
HAVING n_versions > 1
