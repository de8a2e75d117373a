WITH s AS (
    SELECT school_year, district_code, sum(COALESCE(gr_03, 0) + COALESCE(gr_04, 0) + COALESCE(gr_05, 0) + COALESCE(gr_06, 0) + COALESCE(gr_07, 0) + COALESCE(gr_08, 0) + COALESCE(gr_09, 0) + COALESCE(gr_10, 0) + COALESCE(as_gr_11, 0) + COALESCE(gr_12, 0)) AS t FROM enrollment GROUP BY school_year, district_code)
SELECT d.school_year, d.district_code, CAST(COALESCE(d.gr_03, 0) + COALESCE(d.gr_04, 0) + COALESCE(d.gr_05, 0) + COALESCE(d.gr_06, 0) + COALESCE(d.gr_07, 0) + COALESCE(d.gr_08, 0) + COALESCE(d.gr_09, 0) + COALESCE(d.gr_10, 0) + COALESCE(d.as_gr_11, 0) + COALESCE(d.gr_12, 0) AS BIGINT) AS district_total,
       CAST(COALESCE(s.t, 0) AS BIGINT) AS school_total,
       CAST((COALESCE(d.gr_03, 0) + COALESCE(d.gr_04, 0) + COALESCE(d.gr_05, 0) + COALESCE(d.gr_06, 0) + COALESCE(d.gr_07, 0) + COALESCE(d.gr_08, 0) + COALESCE(d.gr_09, 0) + COALESCE(d.gr_10, 0) + COALESCE(d.as_gr_11, 0) + COALESCE(d.gr_12, 0)) - COALESCE(s.t, 0) AS BIGINT) AS difference
FROM district_enrollment d LEFT JOIN s ON s.school_year = d.school_year AND s.district_code = d.district_code
