WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code)
    FROM daily_quotes
), calendar AS (
    SELECT seance, row_number() OVER (ORDER BY seance) AS day_no
    FROM (SELECT DISTINCT seance FROM daily_quotes WHERE seance IS NOT NULL)
)
SELECT code, lag(seance) OVER series AS last_before, seance AS first_after,
       day_no - lag(day_no) OVER series - 1 AS n_missed
FROM (SELECT DISTINCT code, seance FROM trimmed WHERE code <> '')
JOIN calendar USING (seance)
WINDOW series AS (PARTITION BY code ORDER BY seance)
QUALIFY n_missed > 0
