WITH deliveries AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM quote_feed
)
SELECT received_on, count(*) AS n_deliveries, count(*) FILTER (seance < received_on) AS n_late,
       count(*) FILTER (seance IS NULL) AS n_undated,
       count(*) FILTER (code IS NULL OR valeur IS NULL) AS n_incomplete,
       count(*) FILTER (cloture = 0) AS zero_closes,
       count(*) FILTER (cloture IS NULL OR NOT isfinite(cloture)) AS null_closes
FROM deliveries
GROUP BY received_on
