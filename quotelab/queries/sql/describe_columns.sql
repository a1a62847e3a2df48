WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
), cells AS (
    SELECT 'cloture' AS column_name, cloture AS value FROM closes
    UNION ALL SELECT 'annee', annee FROM closes
    UNION ALL SELECT 'seance', seance - DATE '1970-01-01' FROM closes
)
SELECT column_name, count(value) AS n_values,
       round_even(round(avg(value) * 100, 7), 0) / 100 AS mean_value,
       if(column_name = 'seance', NULL, round_even(round(stddev_samp(value) * 100, 7), 0) / 100) AS std_value,
       round_even(round(min(value) * 100, 7), 0) / 100 AS min_value,
       round_even(round(quantile_cont(value, 0.25) * 100, 7), 0) / 100 AS q1,
       round_even(round(median(value) * 100, 7), 0) / 100 AS median,
       round_even(round(quantile_cont(value, 0.75) * 100, 7), 0) / 100 AS q3,
       round_even(round(max(value) * 100, 7), 0) / 100 AS max_value
FROM (VALUES ('cloture'), ('annee'), ('seance')) AS described(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
