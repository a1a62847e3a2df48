WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(seance, '\d\d?/\d\d?/\d{4}') AND seance NOT LIKE '%0000'
             THEN try_strptime(seance, '%d/%m/%Y')::DATE END AS seance
    )
    FROM combined_rows
)
SELECT seance, nullif(code, '') AS code, nullif(valeur, '') AS valeur,
       CASE WHEN isfinite(cloture) THEN cloture ELSE 0 END AS cloture
FROM parsed
