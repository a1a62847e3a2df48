WITH cells AS (
    SELECT path,
           unnest([ouverture, cloture, plus_bas, plus_haut, quantite_negociee, nb_transaction, capitaux]) AS cell
    FROM export_rows
), kinds AS (
    SELECT path, CASE
        WHEN isfinite(TRY_CAST(regexp_extract(cell,
            '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE))
            THEN 'readable'
        WHEN isfinite(TRY_CAST(regexp_extract(replace(cell, ',', '.'),
            '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE))
            THEN 'comma'
        WHEN coalesce(cell, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN 'missing'
        ELSE 'junk'
    END AS kind
    FROM cells
)
SELECT path, count(*) // 7 AS n_rows,
       count(*) FILTER (kind = 'readable') AS n_readable,
       count(*) FILTER (kind = 'comma') AS n_comma,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'junk') AS n_junk
FROM kinds
GROUP BY path
