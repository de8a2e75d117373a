WITH f AS (
    SELECT school_year, count(*) AS n_rows,
           count(*) FILTER (WHERE school_code IS NULL) AS null_site,
           count(*) FILTER (WHERE district_code IS NULL) AS null_district,
           count(*) FILTER (WHERE district_code IS NOT NULL
                            AND (length(district_code) <> 6 OR trim(district_code) <> district_code)) AS bad_district,
           count(*) FILTER (WHERE school_code >= 1000) AS long_site,
           CAST(sum(CASE WHEN gr_03 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_04 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_05 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_06 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_07 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_08 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_09 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_10 < 0 THEN 1 ELSE 0 END + CASE WHEN as_gr_11 < 0 THEN 1 ELSE 0 END + CASE WHEN gr_12 < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_counts
    FROM enrollment GROUP BY school_year),
c AS (SELECT school_year, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
        SELECT school_year, count(*) AS n FROM enrollment GROUP BY school_year, district_code, school_code, district_name, school_name, gr_03, gr_04, gr_05, gr_06, gr_07, gr_08, gr_09, gr_10, as_gr_11, gr_12) t GROUP BY school_year)
SELECT f.school_year, n_rows, null_site, null_district, bad_district, long_site, negative_counts,
       COALESCE(c.repeated_rows, 0) AS repeated_rows
FROM f LEFT JOIN c ON c.school_year = f.school_year
