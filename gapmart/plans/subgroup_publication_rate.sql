WITH scoped AS (
    SELECT DISTINCT school_year, full_code,
           CASE WHEN indicator_subtype = 'ELA' THEN 'ELA' ELSE 'Math' END AS subject,
           grade_level, report_subgroup
    FROM assessments
    WHERE education_agency_type = 'School' AND indicator_subtype IN ('ELA', 'Mathematics')
      AND grade_level IN ('03', '04', '05', '06', '07', '08')),
base AS (SELECT DISTINCT school_year, full_code, subject, grade_level FROM scoped WHERE report_subgroup = 'All'),
nb AS (SELECT school_year, subject, count(*) AS n_all_cells FROM base GROUP BY school_year, subject),
ws AS (SELECT s.school_year, s.subject, s.report_subgroup AS subgroup, count(*) AS n_with_subgroup
       FROM scoped s
       WHERE s.report_subgroup <> 'All' AND EXISTS (
           SELECT 1 FROM base b WHERE b.school_year = s.school_year AND b.full_code = s.full_code
             AND b.subject = s.subject AND b.grade_level = s.grade_level)
       GROUP BY s.school_year, s.subject, s.report_subgroup)
SELECT ws.school_year, ws.subject, ws.subgroup, nb.n_all_cells, ws.n_with_subgroup,
       (round((100.0 * CAST(ws.n_with_subgroup AS DOUBLE) / CAST(nb.n_all_cells AS DOUBLE)) * 10.0) / 10.0 + 0.0) AS pct_published
FROM ws JOIN nb ON nb.school_year = ws.school_year AND nb.subject = ws.subject
