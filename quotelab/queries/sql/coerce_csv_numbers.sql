WITH cells AS (
    SELECT path, row_no, ouverture, cloture, plus_bas, plus_haut, quantite_negociee, nb_transaction, capitaux
    FROM export_rows
), numbers AS (
    SELECT path, row_no, TRY_CAST(regexp_extract(
        COLUMNS(* EXCLUDE (path, row_no)),
        '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1) AS DOUBLE)
    FROM cells
)
SELECT path, row_no,
       CASE WHEN isfinite(ouverture) THEN ouverture END AS ouverture,
       CASE WHEN isfinite(cloture) THEN cloture END AS cloture,
       CASE WHEN isfinite(plus_bas) THEN plus_bas END AS plus_bas,
       CASE WHEN isfinite(plus_haut) THEN plus_haut END AS plus_haut,
       coalesce(TRY_CAST(trunc(quantite_negociee) AS BIGINT), 0) AS quantite_negociee,
       coalesce(TRY_CAST(trunc(nb_transaction) AS BIGINT), 0) AS nb_transaction,
       CASE WHEN isfinite(capitaux) THEN capitaux END AS capitaux
FROM numbers
