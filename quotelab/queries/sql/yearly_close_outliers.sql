WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, code, valeur,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
), boxed AS (
    SELECT *, quantile_cont(cloture, 0.25) OVER peers AS q1, quantile_cont(cloture, 0.75) OVER peers AS q3
    FROM closes
    WINDOW peers AS (PARTITION BY annee)
), judged AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
           CASE WHEN cloture < fence_low - 1e-9 THEN 'low'
                WHEN cloture > fence_high + 1e-9 THEN 'high' END AS side
    FROM boxed
)
SELECT annee, seance, code, valeur, cloture, side
FROM judged
WHERE side IS NOT NULL
