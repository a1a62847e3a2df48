WITH trimmed AS (
    SELECT * REPLACE (
        regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
        regexp_replace(valeur, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS valeur
    )
    FROM daily_quotes
)
SELECT code, first(valeur ORDER BY seance DESC, valeur) FILTER (valeur <> '') AS latest_name,
       count(DISTINCT nullif(valeur, '')) AS n_names, count(*) AS n_rows,
       count(DISTINCT seance) AS trading_days, min(seance) AS first_seance, max(seance) AS last_seance,
       avg(cloture) FILTER (isfinite(cloture) AND cloture > 0) AS mean_close,
       median(cloture) FILTER (isfinite(cloture) AND cloture > 0) AS median_close,
       sum(quantite_negociee)::BIGINT AS total_volume
FROM trimmed
WHERE seance IS NOT NULL AND code <> ''
GROUP BY code
