SELECT * FROM assessments
