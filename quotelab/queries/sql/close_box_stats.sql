WITH closes AS (
    SELECT seance, code, valeur, CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
), boxed AS (
    SELECT *, quantile_cont(cloture, 0.25) OVER peers AS q1, quantile_cont(cloture, 0.75) OVER peers AS q3
    FROM closes
    WINDOW peers AS ()
), judged AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
           CASE WHEN cloture < fence_low - 1e-9 THEN 'low'
                WHEN cloture > fence_high + 1e-9 THEN 'high' END AS side
    FROM boxed
)
SELECT count(*) AS n_rows, q1, median(cloture) AS median, q3,
       least(min(cloture) FILTER (side IS NULL), q1) AS whisker_low,
       greatest(max(cloture) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS n_outliers
FROM judged
GROUP BY q1, q3
