WITH quotes AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(ouverture) THEN ouverture END AS ouverture,
        CASE WHEN isfinite(cloture) THEN cloture END AS cloture,
        CASE WHEN isfinite(plus_bas) THEN plus_bas END AS plus_bas,
        CASE WHEN isfinite(plus_haut) THEN plus_haut END AS plus_haut,
        CASE WHEN isfinite(capitaux) THEN capitaux END AS capitaux
    )
    FROM daily_quotes
), kept AS (
    SELECT DISTINCT * FROM quotes WHERE code IS NOT NULL AND valeur IS NOT NULL
), counts AS (
    SELECT count(*) AS rows_before, count(*) FILTER (code IS NULL OR valeur IS NULL) AS incomplete_rows,
           (SELECT count(*) FROM kept) AS rows_after
    FROM quotes
)
SELECT rows_before, incomplete_rows, rows_before - incomplete_rows - rows_after AS repeated_rows,
       rows_before - rows_after AS rows_removed, rows_after
FROM counts
