WITH v AS (
    SELECT school_year, full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup, advanced, proficient, indicator_value, count(*) AS n,
           min(published_at) AS f, max(published_at) AS l
    FROM assessments GROUP BY school_year, full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup, advanced, proficient, indicator_value)
SELECT school_year, full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(f) AS first_published, max(l) AS last_published
FROM v GROUP BY school_year, full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup HAVING count(*) >= 2
