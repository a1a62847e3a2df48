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
SELECT * REPLACE (
    strftime(seance, '%d/%m/%Y') AS seance,
    nullif(groupe, '') AS groupe,
    nullif(code, '') AS code,
    nullif(valeur, '') AS valeur
)
FROM quotes
