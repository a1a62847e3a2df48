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
), pairs AS (
    SELECT own.code, peer.code AS peer_code, count(*) AS n_common, corr(own.log_return, peer.log_return) AS exact,
           if(abs(exact) <= 1e-9, 0, exact) AS correlation
    FROM returns own JOIN returns peer ON own.seance = peer.seance AND own.code <> peer.code
    GROUP BY own.code, peer.code
    HAVING count(*) >= 20 AND least(stddev_samp(own.log_return), stddev_samp(peer.log_return)) >= 1e-6
)
SELECT code, (row_number() OVER (PARTITION BY code ORDER BY round(correlation, 9) DESC, peer_code))::INT AS place,
       peer_code, n_common, correlation
FROM pairs
QUALIFY place <= 5
