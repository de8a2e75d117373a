SELECT school_year, full_code, education_agency_type, indicator_subtype, grade_level,
       report_subgroup, published_at, count(*) AS n_copies
FROM assessments GROUP BY full_code, school_name, district_name, education_agency_type, indicator_subtype, grade_level, report_subgroup, advanced, proficient, indicator_value, school_year, source_file, published_at HAVING count(*) > 1
