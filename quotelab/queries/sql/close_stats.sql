WITH closes AS (
    SELECT seance, code, valeur, CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
)
SELECT count(*) AS n_rows,
       round_even(round(avg(cloture) * 100, 7), 0) / 100 AS mean_close,
       round_even(round(median(cloture) * 100, 7), 0) / 100 AS median_close,
       round_even(round(stddev_samp(cloture) * 100, 7), 0) / 100 AS std_close,
       round_even(round(min(cloture) * 100, 7), 0) / 100 AS min_close,
       round_even(round(max(cloture) * 100, 7), 0) / 100 AS max_close
FROM closes
