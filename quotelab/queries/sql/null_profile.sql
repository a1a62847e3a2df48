WITH quotes AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(ouverture) THEN ouverture END AS ouverture,
        CASE WHEN isfinite(cloture) THEN cloture END AS cloture,
        CASE WHEN isfinite(plus_bas) THEN plus_bas END AS plus_bas,
        CASE WHEN isfinite(plus_haut) THEN plus_haut END AS plus_haut,
        CASE WHEN isfinite(capitaux) THEN capitaux END AS capitaux
    )
    FROM daily_quotes
), counts AS (
    SELECT count(*) AS n_rows, count(COLUMNS(*))
    FROM quotes
)
SELECT column_name, n_rows - n_filled AS n_missing,
       100e0 * (n_rows - n_filled) / nullif(n_rows, 0) AS missing_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
