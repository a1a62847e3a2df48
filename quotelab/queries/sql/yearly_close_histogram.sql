WITH closes AS (
    SELECT year(seance)::INT AS annee, seance, code, valeur,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM daily_quotes
    WHERE seance IS NOT NULL
), spans AS (
    SELECT annee, min(cloture) - if(min(cloture) = max(cloture), 0.5, 0) AS low,
           max(cloture) + if(min(cloture) = max(cloture), 0.5, 0) AS high
    FROM closes
    GROUP BY annee
    HAVING count(*) > 0
), counts AS (
    SELECT annee, least(floor((cloture - low) / ((high - low) / 30) + 1e-9), 29) + 1 AS bin,
           count(*) AS n_rows
    FROM closes JOIN spans USING (annee)
    GROUP BY ALL
)
SELECT annee, bin::INT AS bin, low + (bin - 1) * (high - low) / 30 AS bin_low,
       low + bin * (high - low) / 30 AS bin_high, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM spans)
LEFT JOIN counts USING (annee, bin)
