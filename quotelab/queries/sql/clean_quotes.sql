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
    regexp_replace(groupe, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS groupe,
    regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
    regexp_replace(valeur, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS valeur
)
FROM (SELECT DISTINCT * FROM quotes WHERE code IS NOT NULL AND valeur IS NOT NULL)
