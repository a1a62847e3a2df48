WITH parts AS (
    SELECT path, row_no, seance AS seance_orig, regexp_extract_all(seance, '\d+') AS p,
           CASE WHEN length(p[3]) = 4 THEN '' WHEN p[3] <= '25' THEN '20' ELSE '19' END || p[3] AS full_year
    FROM export_rows
    WHERE regexp_full_match(seance, '[\s\v\x85\pZ]*\d\d?/\d\d?/(\d\d){1,2}[\s\v\x85\pZ]*')
), readings AS (
    SELECT path, row_no, seance_orig,
           try_strptime(concat_ws('-', full_year, p[1], p[2]), '%Y-%m-%d')::DATE AS seance,
           try_strptime(concat_ws('-', full_year, p[2], p[1]), '%Y-%m-%d')::DATE AS day_first_seance
    FROM parts
    WHERE full_year <> '0000'
), month_first AS (
    SELECT path
    FROM readings
    GROUP BY path
    HAVING count(seance) FILTER (day_first_seance IS NULL) > count(day_first_seance) FILTER (seance IS NULL)
)
SELECT * FROM readings SEMI JOIN month_first USING (path) WHERE seance <> day_first_seance
