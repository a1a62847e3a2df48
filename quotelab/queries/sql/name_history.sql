WITH trimmed AS (
    SELECT * REPLACE (
        regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
        regexp_replace(valeur, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS valeur
    )
    FROM daily_quotes
), sessions AS (
    SELECT code, seance, min(valeur) AS valeur
    FROM trimmed
    WHERE seance IS NOT NULL AND code <> '' AND valeur <> ''
    GROUP BY code, seance
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY seance)
            - row_number() OVER (PARTITION BY code, valeur ORDER BY seance) AS run
    FROM sessions
)
SELECT code, min(seance) AS first_seance, max(seance) AS last_seance, valeur, count(*) AS n_sessions,
       last_seance = max(last_seance) OVER (PARTITION BY code) AS is_current
FROM runs
GROUP BY code, valeur, run
