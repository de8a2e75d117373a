SELECT 'education_agency_type' AS column_name, education_agency_type AS value, count(*) AS n_rows,
       lower(trim(education_agency_type)) IN ('school', 'district', 'state') AS matches_if_cleaned
FROM assessments
WHERE education_agency_type IS NOT NULL AND education_agency_type NOT IN ('School', 'District', 'State')
GROUP BY education_agency_type
UNION ALL
SELECT 'indicator_subtype', indicator_subtype, count(*),
       lower(trim(indicator_subtype)) IN ('ela', 'mathematics', 'science', 'history', 'composite')
FROM assessments
WHERE indicator_subtype IS NOT NULL
  AND indicator_subtype NOT IN ('ELA', 'Mathematics', 'Science', 'History', 'Composite')
GROUP BY indicator_subtype
UNION ALL
SELECT 'grade_level', grade_level, count(*),
       lower(trim(grade_level)) IN ('03', '04', '05', '06', '07', '08', 'hs', 'all', '3', '4', '5', '6', '7', '8')
FROM assessments
WHERE grade_level IS NOT NULL AND grade_level NOT IN ('03', '04', '05', '06', '07', '08', 'HS', 'All')
GROUP BY grade_level
UNION ALL
SELECT 'report_subgroup', report_subgroup, count(*), lower(trim(report_subgroup)) = 'all'
FROM assessments
WHERE report_subgroup IS NOT NULL AND lower(trim(report_subgroup)) = 'all' AND report_subgroup <> 'All'
GROUP BY report_subgroup
