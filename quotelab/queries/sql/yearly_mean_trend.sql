WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(seance, '\d\d?/\d\d?/\d{4}') AND seance NOT LIKE '%0000'
             THEN try_strptime(seance, '%d/%m/%Y')::DATE END AS seance
    )
    FROM combined_rows
), closes AS (
    SELECT year(seance)::INT AS annee, seance, coalesce(nullif(code, ''), '0.0') AS code,
           CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
    FROM parsed
    WHERE seance IS NOT NULL
)
SELECT annee, avg(cloture) AS mean_close, min(cloture) AS min_close, max(cloture) AS max_close,
       count(*) AS n_rows
FROM closes
GROUP BY annee
