WITH trimmed AS (
    SELECT path, row_no, seance AS seance_orig,
           regexp_replace(seance, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS written
    FROM export_rows
), parts AS (
    SELECT *, regexp_extract_all(written, '\d+') AS p,
           CASE WHEN length(p[3]) = 4 THEN '' WHEN p[3] <= '25' THEN '20' ELSE '19' END || p[3] AS last_year
    FROM trimmed
), candidates AS (
    SELECT *, CASE
        WHEN regexp_full_match(written, '\d\d?(/\d\d?/|-\d\d?-)(\d\d){1,2}') THEN coalesce(
            try_strptime(concat_ws('-', last_year, p[2], p[1]), '%Y-%m-%d'),
            if(written LIKE '%/%', try_strptime(concat_ws('-', last_year, p[1], p[2]), '%Y-%m-%d'), NULL))
        WHEN regexp_full_match(written, '\d{4}(/\d\d?/|-\d\d?-)\d\d?')
            THEN try_strptime(replace(written, '/', '-'), '%Y-%m-%d')
        WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(written, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    END AS moment
    FROM parts
), parsed AS (
    SELECT path, row_no, seance_orig, CASE WHEN year(moment) > 0 THEN moment END AS own
    FROM candidates
), neighbours AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no) AS earlier,
           last_value(own IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no DESC) AS later
    FROM parsed
)
SELECT path, row_no, seance_orig, coalesce(earlier, later) AS seance,
       year(coalesce(earlier, later))::INT AS annee,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'forward'
            WHEN later IS NOT NULL THEN 'backward' ELSE 'none' END AS origin
FROM neighbours
