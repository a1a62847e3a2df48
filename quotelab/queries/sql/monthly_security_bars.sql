WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), daily AS (
    SELECT code, seance, avg(cloture) AS cloture, sum(quantite_negociee) AS volume
    FROM trimmed
    WHERE seance IS NOT NULL AND code <> '' AND isfinite(cloture) AND cloture > 0
    GROUP BY code, seance
)
SELECT code, year(seance)::INT AS annee, month(seance)::INT AS mois, count(*) AS n_sessions,
       arg_min(cloture, seance) AS first_close, arg_max(cloture, seance) AS last_close,
       min(cloture) AS min_close, max(cloture) AS max_close, avg(cloture) AS mean_close,
       sum(volume)::BIGINT AS total_volume
FROM daily
GROUP BY code, annee, mois
