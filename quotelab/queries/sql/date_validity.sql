WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(seance, '\d\d?/\d\d?/\d{4}') AND seance NOT LIKE '%0000'
             THEN try_strptime(seance, '%d/%m/%Y')::DATE END AS seance
    )
    FROM combined_rows
)
SELECT count(*) AS n_rows, count(seance) AS n_valid, count(*) - count(seance) AS n_invalid,
       100e0 * count(seance) / nullif(count(*), 0) AS valid_pct
FROM parsed
