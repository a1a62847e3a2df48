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
SELECT (row_number() OVER sorted)::INT AS place, seance, coalesce(left(valeur, 30), 'N/A') AS company,
       cloture, quantite_negociee
FROM quotes
WINDOW sorted AS (
    ORDER BY seance, valeur, groupe, code,
             ouverture, cloture, plus_bas, plus_haut, quantite_negociee, nb_transaction, capitaux
)
QUALIFY place <= 3
