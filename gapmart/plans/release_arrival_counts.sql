SELECT source_file, school_year, count(*) AS n_rows,
       count(*) FILTER (WHERE education_agency_type = 'School' AND indicator_subtype IN ('ELA', 'Mathematics')
                        AND grade_level IN ('03', '04', '05', '06', '07', '08') AND report_subgroup = 'All') AS n_in_scope,
       min(published_at) AS first_published
FROM assessments GROUP BY source_file, school_year
