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
SELECT *, list_filter([
    CASE WHEN ouverture < 0 OR cloture < 0 OR plus_bas < 0 OR plus_haut < 0
           OR quantite_negociee < 0 OR nb_transaction < 0 OR capitaux < 0 THEN 'negative' END,
    CASE WHEN plus_haut > 0 AND plus_bas > plus_haut THEN 'low_above_high' END,
    CASE WHEN ouverture > 0 AND (ouverture < plus_bas OR (plus_haut > 0 AND ouverture > plus_haut))
         THEN 'open_outside' END,
    CASE WHEN cloture > 0 AND (cloture < plus_bas OR (plus_haut > 0 AND cloture > plus_haut))
         THEN 'close_outside' END,
    CASE WHEN (quantite_negociee = 0) <> (nb_transaction = 0) THEN 'counts_disagree' END
], lambda fault: fault IS NOT NULL) AS faults
FROM quotes
WHERE len(faults) > 0
