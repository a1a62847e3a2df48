WITH feed AS (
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
)
SELECT * EXCLUDE (delivery_id, received_at), delivery_id, received_at
FROM newest
