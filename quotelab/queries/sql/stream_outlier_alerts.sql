WITH quartiles AS (
    SELECT code, quantile_cont(cloture, 0.25) AS q1, quantile_cont(cloture, 0.75) AS q3
    FROM daily_quotes
    WHERE isfinite(cloture) AND cloture > 0
    GROUP BY code
), boxed AS (
    SELECT *
    FROM quote_feed JOIN quartiles USING (code)
    WHERE isfinite(cloture) AND cloture > 0
), judged AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
           CASE WHEN cloture < fence_low - 1e-9 THEN 'low'
                WHEN cloture > fence_high + 1e-9 THEN 'high' END AS side
    FROM boxed
)
SELECT DISTINCT delivery_id, seance, code, cloture, side
FROM judged
WHERE side IS NOT NULL
