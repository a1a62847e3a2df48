SELECT count(*) AS n_rows, count(*) FILTER (cloture = 0) AS zero_closes,
       count(*) FILTER (cloture IS NULL OR NOT isfinite(cloture)) AS null_closes
FROM daily_quotes
