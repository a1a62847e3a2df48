WITH closes AS (
    SELECT seance, code, valeur, CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
), spans AS (
    SELECT min(cloture) - if(min(cloture) = max(cloture), 0.5, 0) AS low,
           max(cloture) + if(min(cloture) = max(cloture), 0.5, 0) AS high
    FROM closes
    HAVING count(*) > 0
), counts AS (
    SELECT least(floor((cloture - low) / ((high - low) / 30) + 1e-9), 29) + 1 AS bin,
           count(*) AS n_rows
    FROM closes JOIN spans ON cloture BETWEEN low AND high
    GROUP BY ALL
)
SELECT bin::INT AS bin, low + (bin - 1) * (high - low) / 30 AS bin_low,
       low + bin * (high - low) / 30 AS bin_high, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM spans)
LEFT JOIN counts USING (bin)
