WITH closes AS (
    SELECT seance, code, valeur, CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
), samples AS (
    SELECT list(cloture) AS prices, count(*) AS n, stddev_samp(cloture) * pow(n, -0.2) AS h,
           min(cloture) AS low, max(cloture) AS high
    FROM closes
    HAVING low < high
), grid AS (
    SELECT *, low + (point_no - 1) * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM samples)
), curve AS (
    SELECT *, list_sum([exp(-pow((x - c) / h, 2) / 2) FOR c IN prices]) / (n * h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point_no::INT AS point_no, x, if(height < 1e-200, 0, height) AS density,
       density * n * (high - low) / 30 AS scaled_count
FROM curve
