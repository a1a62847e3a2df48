WITH unfilled AS (
    SELECT nullif(seance, '') AS seance, nullif(code, '') AS code, nullif(valeur, '') AS valeur,
           if(isfinite(cloture), cloture, NULL) AS cloture
    FROM combined_rows
), filled AS (
    SELECT coalesce(COLUMNS(*), '0.0') FROM unfilled
), counts AS (
    SELECT 'before' AS step, count(*) AS n_rows, count(COLUMNS(*)) FROM unfilled
    UNION ALL
    SELECT 'after', count(*), count(COLUMNS(*)) FROM filled
)
SELECT step, column_name, n_rows - n_filled AS n_missing,
       100e0 * (n_rows - n_filled) / nullif(n_rows, 0) AS missing_pct
FROM (UNPIVOT counts ON seance, code, valeur, cloture INTO NAME column_name VALUE n_filled)
