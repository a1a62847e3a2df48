WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
)
SELECT annee, count(*) AS n_rows,
       round_even(round(avg(cloture) * 100, 7), 0) / 100 AS mean_close,
       round_even(round(median(cloture) * 100, 7), 0) / 100 AS median_close,
       round_even(round(stddev_samp(cloture) * 100, 7), 0) / 100 AS std_close,
       round_even(round(min(cloture) * 100, 7), 0) / 100 AS min_close,
       round_even(round(max(cloture) * 100, 7), 0) / 100 AS max_close,
       count(DISTINCT code) AS n_codes
FROM closes
GROUP BY annee
