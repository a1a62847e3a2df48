WITH history AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(ouverture) THEN ouverture END AS ouverture,
        CASE WHEN isfinite(cloture) THEN cloture END AS cloture,
        CASE WHEN isfinite(plus_bas) THEN plus_bas END AS plus_bas,
        CASE WHEN isfinite(plus_haut) THEN plus_haut END AS plus_haut,
        CASE WHEN isfinite(capitaux) THEN capitaux END AS capitaux
    )
    FROM daily_quotes
), feed AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(ouverture) THEN ouverture END AS ouverture,
        CASE WHEN isfinite(cloture) THEN cloture END AS cloture,
        CASE WHEN isfinite(plus_bas) THEN plus_bas END AS plus_bas,
        CASE WHEN isfinite(plus_haut) THEN plus_haut END AS plus_haut,
        CASE WHEN isfinite(capitaux) THEN capitaux END AS capitaux
    )
    FROM quote_feed
), newest AS (
    SELECT *
    FROM feed
    WHERE seance IS NOT NULL AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seance, code ORDER BY received_at DESC, delivery_id DESC) = 1
), compared AS (
    SELECT seance, code, bool_or(n.code IS NOT NULL) AS sent, bool_or(h.code IS NOT NULL) AS held, bool_or(
        h.ouverture IS NOT DISTINCT FROM n.ouverture AND
        h.cloture IS NOT DISTINCT FROM n.cloture AND
        h.plus_bas IS NOT DISTINCT FROM n.plus_bas AND
        h.plus_haut IS NOT DISTINCT FROM n.plus_haut AND
        h.quantite_negociee IS NOT DISTINCT FROM n.quantite_negociee AND
        h.nb_transaction IS NOT DISTINCT FROM n.nb_transaction AND
        h.capitaux IS NOT DISTINCT FROM n.capitaux
    ) AS same
    FROM history h FULL JOIN newest n USING (seance, code)
    WHERE code IS NOT NULL
    GROUP BY 1, 2
)
SELECT seance, count(*) FILTER (same) AS n_same, count(*) FILTER (sent AND held AND NOT same) AS n_different,
       count(*) FILTER (NOT held) AS n_new, count(*) FILTER (NOT sent) AS n_undelivered
FROM compared
GROUP BY seance
HAVING bool_or(sent)
