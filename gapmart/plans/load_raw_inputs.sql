SELECT 'raw_assessments' AS table_name, count(*) AS n_rows FROM assessments
UNION ALL SELECT 'raw_enrollment', count(*) FROM enrollment
