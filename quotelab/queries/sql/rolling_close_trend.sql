WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), daily AS (
    SELECT code, seance, avg(cloture) AS cloture, sum(quantite_negociee) AS volume
    FROM trimmed
    WHERE seance IS NOT NULL AND code <> '' AND isfinite(cloture) AND cloture > 0
    GROUP BY code, seance
)
SELECT code, seance, cloture, cloture / lag(cloture) OVER recent AS close_ratio,
       avg(cloture) OVER recent AS moving_mean, (count(*) OVER recent)::INT AS n_in_mean
FROM daily
WINDOW recent AS (PARTITION BY code ORDER BY seance ROWS 19 PRECEDING)
