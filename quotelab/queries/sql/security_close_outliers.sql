WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), closes AS (
    SELECT year(seance)::INT AS annee, *
    FROM trimmed
    WHERE seance IS NOT NULL AND code <> '' AND isfinite(cloture) AND cloture > 0
), boxed AS (
    SELECT *, quantile_cont(cloture, 0.25) OVER peers AS q1, quantile_cont(cloture, 0.75) OVER peers AS q3
    FROM closes
    WINDOW peers AS (PARTITION BY code, annee)
), judged AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
           CASE WHEN cloture < fence_low - 1e-9 THEN 'low'
                WHEN cloture > fence_high + 1e-9 THEN 'high' END AS side
    FROM boxed
)
SELECT annee, seance, code, valeur, cloture, fence_low, fence_high
FROM judged
WHERE side IS NOT NULL
