WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), daily AS (
    SELECT code, seance, avg(cloture) AS cloture, sum(quantite_negociee) AS volume
    FROM trimmed
    WHERE seance IS NOT NULL AND code <> '' AND isfinite(cloture) AND cloture > 0
    GROUP BY code, seance
)
SELECT code, count(*) AS n_sessions, exp(regr_slope(y, x)) AS daily_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * min(x)) AS fitted_first,
       exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS fitted_last
FROM (SELECT code, ln(cloture) AS y, seance - DATE '1970-01-01' AS x FROM daily)
GROUP BY code
HAVING count(*) > 1
