WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), calendar AS (
    SELECT seance, lag(seance) OVER (ORDER BY seance) AS day_before
    FROM (SELECT DISTINCT seance FROM daily_quotes WHERE seance IS NOT NULL)
), daily AS (
    SELECT code, seance, day_before, avg(cloture) AS cloture
    FROM trimmed JOIN calendar USING (seance)
    WHERE code <> '' AND isfinite(cloture) AND cloture > 0
    GROUP BY ALL
), returns AS (
    SELECT today.code, today.seance, ln(today.cloture / earlier.cloture) AS log_return
    FROM daily today JOIN daily earlier ON earlier.code = today.code AND earlier.seance = today.day_before
), figures AS (
    SELECT code, year(seance)::INT AS annee, count(*) AS n_returns, stddev_samp(log_return) AS volatility,
           if(stddev_samp(market) >= 1e-6, regr_slope(log_return, market), NULL) AS beta
    FROM (SELECT *, avg(log_return) OVER (PARTITION BY seance) AS market FROM returns)
    GROUP BY ALL
), falls AS (
    SELECT later.code, year(later.seance)::INT AS annee, max(1 - later.cloture / earlier.cloture) AS max_drawdown
    FROM daily later JOIN daily earlier
        ON earlier.code = later.code AND year(earlier.seance) = year(later.seance) AND earlier.seance <= later.seance
    GROUP BY ALL
)
SELECT code, annee, n_returns,
       if(abs(volatility) <= 1e-9, 0, volatility) AS volatility,
       if(abs(beta) <= 1e-9, 0, beta) AS beta,
       if(max_drawdown <= 1e-9, 0, max_drawdown) AS max_drawdown
FROM figures JOIN falls USING (code, annee)
