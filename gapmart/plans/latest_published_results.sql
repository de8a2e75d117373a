WITH l AS (SELECT school_year, full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup, max(published_at) AS m FROM assessments GROUP BY school_year, full_code, education_agency_type, indicator_subtype, grade_level, report_subgroup)
SELECT DISTINCT a.full_code, a.school_name, a.district_name, a.education_agency_type, a.indicator_subtype, a.grade_level, a.report_subgroup, a.advanced, a.proficient, a.indicator_value, a.school_year, a.source_file, a.published_at
FROM assessments a JOIN l
  ON a.school_year IS NOT DISTINCT FROM l.school_year AND a.full_code IS NOT DISTINCT FROM l.full_code AND a.education_agency_type IS NOT DISTINCT FROM l.education_agency_type AND a.indicator_subtype IS NOT DISTINCT FROM l.indicator_subtype AND a.grade_level IS NOT DISTINCT FROM l.grade_level AND a.report_subgroup IS NOT DISTINCT FROM l.report_subgroup
 AND a.published_at = l.m
