"""Schemas and vocabulary of the results feed and the enrollment roster."""

from __future__ import annotations

from pyspark.sql import types as T

ASSESSMENTS = T.StructType([
    T.StructField("full_code", T.StringType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("education_agency_type", T.StringType()),
    T.StructField("indicator_subtype", T.StringType()),
    T.StructField("grade_level", T.StringType()),
    T.StructField("report_subgroup", T.StringType()),
    T.StructField("advanced", T.DoubleType()),
    T.StructField("proficient", T.DoubleType()),
    T.StructField("indicator_value", T.DoubleType()),
    T.StructField("school_year", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

ROSTER_GRADE_COLUMNS = ("gr_03", "gr_04", "gr_05", "gr_06", "gr_07", "gr_08",
                        "gr_09", "gr_10", "as_gr_11", "gr_12")

ENROLLMENT = T.StructType([
    T.StructField("school_year", T.StringType()),
    T.StructField("district_code", T.StringType()),
    T.StructField("school_code", T.DoubleType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("school_name", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ROSTER_GRADE_COLUMNS],
])

DISTRICT_ENROLLMENT = T.StructType([
    T.StructField("school_year", T.StringType()),
    T.StructField("district_code", T.StringType()),
    T.StructField("district_name", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ROSTER_GRADE_COLUMNS],
])

# Vocabulary of the published feed, as printed in the release files.
AGENCY_TYPES = ("School", "District", "State")
SUBJECT_LABELS = ("ELA", "Mathematics", "Science", "History", "Composite")
GRADE_LABELS = ("03", "04", "05", "06", "07", "08", "HS", "All")
ALL_STUDENTS = "All"
SCHOOL = "School"

# Scope of the mart: the two subjects (feed label -> mart label) and the
# tested grades that the roster's grade 3-8 columns describe.
SUBJECT_MAP = {"ELA": "ELA", "Mathematics": "Math"}
MART_SUBJECTS = ("ELA", "Math")
GRADES = ("03", "04", "05", "06", "07", "08")

# Mart columns, in order.
MART_COLUMNS = ("school_year", "school_code", "subject", "school_name", "district_name",
                "grades_with_data", "grades_in_universe", "pct_proficient",
                "enrollment_with_data", "enrollment_in_universe", "suppression_flag")

# Length of the compound school key: 6-character district code + 3-digit site.
KEY_WIDTH = 9
SITE_WIDTH = 3
