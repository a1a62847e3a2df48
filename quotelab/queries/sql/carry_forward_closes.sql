WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), daily AS (
    SELECT code, seance, avg(cloture) AS cloture, sum(quantite_negociee) AS volume
    FROM trimmed
    WHERE seance IS NOT NULL AND code <> '' AND isfinite(cloture) AND cloture > 0
    GROUP BY code, seance
), calendar AS (
    SELECT seance, row_number() OVER (ORDER BY seance) AS day_no
    FROM (SELECT DISTINCT seance FROM daily_quotes WHERE seance IS NOT NULL)
), listed_days AS (
    SELECT code, seance, day_no
    FROM (SELECT code, min(seance) AS first_seance, max(seance) AS last_seance FROM daily GROUP BY code)
    JOIN calendar ON seance BETWEEN first_seance AND last_seance
)
SELECT d.code, d.seance, p.cloture, p.seance AS priced_on, d.day_no - p.day_no AS days_stale
FROM listed_days d
ASOF JOIN (SELECT * FROM daily JOIN calendar USING (seance)) p ON d.code = p.code AND d.seance >= p.seance
