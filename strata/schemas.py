"""Column layouts of the enrolment tables.

The daily export has 34 columns in a fixed order; the typed read binds
fields to them by position, so the order below is part of the format.
Bronze adds the batch date, silver retypes the two business dates and the
completion label, and the gold star splits silver into two dimensions and
one fact table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# The 34 export columns in file order, with their landing (bronze) types.
EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Student_ID", S),
    ("Name", S),
    ("Age", I),
    ("Gender", S),
    ("Grade_Level", S),
    ("Course_ID", S),
    ("Course_Name", S),
    ("Enrollment_Date", S),
    ("Completion_Date", S),
    ("Status", S),
    ("Final_Grade", S),
    ("Attendance_Rate", D),
    ("Time_Spent_on_Course_hrs", D),
    ("Assignments_Completed", I),
    ("Quizzes_Completed", I),
    ("Forum_Posts", I),
    ("Messages_Sent", I),
    ("Quiz_Average_Score", D),
    ("Assignment_Scores", S),
    ("Assignment_Average_Score", D),
    ("Project_Score", D),
    ("Extra_Credit", D),
    ("Overall_Performance", D),
    ("Feedback_Score", D),
    ("Parent_Involvement", S),
    ("Demographic_Group", S),
    ("Internet_Access", S),
    ("Learning_Disabilities", S),
    ("Preferred_Learning_Style", S),
    ("Language_Proficiency", S),
    ("Participation_Rate", S),
    ("Completion_Time_Days", I),
    ("Performance_Score", D),
    ("Course_Completion_Rate", D),
]

EXPORT_COLUMNS: list[str] = [name for name, _ in EXPORT_FIELDS]
BATCH_DATE = "Processing_Date"
ENROLMENT_KEY: list[str] = ["Student_ID", "Course_ID"]
STUDENT_KEY = "Student_ID"
COURSE_KEY = "Course_ID"

# Columns whose silver type differs from the landing type.
_SILVER_RETYPED: dict[str, T.DataType] = {
    "Enrollment_Date": T.DateType(),
    "Completion_Date": T.DateType(),
    "Course_Completion_Rate": S,
}


def _struct(fields, nullable=True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


LANDING_TEXT_SCHEMA = _struct([(n, S) for n in EXPORT_COLUMNS] + [(BATCH_DATE, T.DateType())])
EXPORT_SCHEMA = _struct(EXPORT_FIELDS)
BRONZE_SCHEMA = _struct(EXPORT_FIELDS + [(BATCH_DATE, T.DateType())])
SILVER_SCHEMA = _struct(
    [(n, _SILVER_RETYPED.get(n, t)) for n, t in EXPORT_FIELDS] + [(BATCH_DATE, T.DateType())]
)
SILVER_COLUMNS: list[str] = SILVER_SCHEMA.fieldNames()

# Silver columns declared NOT NULL, in schema order.
SILVER_NOT_NULL: list[str] = [
    "Age",
    "Gender",
    "Status",
    "Final_Grade",
    "Attendance_Rate",
    "Time_Spent_on_Course_hrs",
    "Assignments_Completed",
    "Quizzes_Completed",
    "Forum_Posts",
    "Messages_Sent",
    "Quiz_Average_Score",
    "Assignment_Average_Score",
    "Project_Score",
    "Extra_Credit",
    "Overall_Performance",
    "Feedback_Score",
    "Parent_Involvement",
    "Demographic_Group",
    "Internet_Access",
    "Learning_Disabilities",
    "Preferred_Learning_Style",
    "Language_Proficiency",
    "Participation_Rate",
    "Performance_Score",
    "Course_Completion_Rate",
]

# Silver null replacements, by value.
INT_ZERO_COLUMNS = [
    "Age",
    "Assignments_Completed",
    "Quizzes_Completed",
    "Forum_Posts",
    "Messages_Sent",
    "Completion_Time_Days",
]
DOUBLE_ZERO_COLUMNS = [
    "Attendance_Rate",
    "Time_Spent_on_Course_hrs",
    "Quiz_Average_Score",
    "Assignment_Average_Score",
    "Project_Score",
    "Extra_Credit",
    "Overall_Performance",
    "Feedback_Score",
    "Performance_Score",
    "Course_Completion_Rate",
]
UNKNOWN_COLUMNS = [
    "Gender",
    "Parent_Involvement",
    "Demographic_Group",
    "Internet_Access",
    "Learning_Disabilities",
    "Preferred_Learning_Style",
    "Language_Proficiency",
    "Participation_Rate",
]
# Text replacements: the profile default, the open status and the ungraded mark.
UNKNOWN = "Unknown"
OPEN_STATUS = "In-progress"
NO_GRADE = "N/A"
# An open enrolment is given this completion text before dates are parsed.
OPEN_END_TEXT = "12/31/9999"
OPEN_END_ISO = "9999-12-31"
# Completion label: at most this many days is on time.
ON_TIME_DAYS = 90
ON_TIME = "On-Time"
DELAYED = "Delayed"
# Performance score weights for quiz, assignment average and project.
SCORE_WEIGHTS: list[tuple[str, float]] = [
    ("Quiz_Average_Score", 0.2),
    ("Assignment_Average_Score", 0.2),
    ("Project_Score", 0.1),
]
REQUIRED_COLUMNS = ["Student_ID", "Course_ID", "Enrollment_Date"]

# Gold star.
STUDENT_COLUMNS = [
    "Student_ID",
    "Name",
    "Age",
    "Gender",
    "Demographic_Group",
    "Internet_Access",
    "Learning_Disabilities",
    "Preferred_Learning_Style",
    "Language_Proficiency",
    "Parent_Involvement",
]
COURSE_COLUMNS = ["Course_ID", "Course_Name", "Grade_Level"]
FACT_COLUMNS = [
    "Student_ID",
    "Course_ID",
    "Enrollment_Date",
    "Completion_Date",
    "Status",
    "Final_Grade",
    "Attendance_Rate",
    "Time_Spent_on_Course_hrs",
    "Assignments_Completed",
    "Quizzes_Completed",
    "Forum_Posts",
    "Messages_Sent",
    "Quiz_Average_Score",
    "Assignment_Scores",
    "Assignment_Average_Score",
    "Project_Score",
    "Extra_Credit",
    "Overall_Performance",
    "Feedback_Score",
    "Completion_Time_Days",
    "Performance_Score",
    "Course_Completion_Rate",
    BATCH_DATE,
]
FACT_NOT_NULL = [
    "Status",
    "Final_Grade",
    "Attendance_Rate",
    "Time_Spent_on_Course_hrs",
    "Assignments_Completed",
    "Quizzes_Completed",
    "Forum_Posts",
    "Messages_Sent",
    "Quiz_Average_Score",
    "Assignment_Average_Score",
    "Project_Score",
    "Extra_Credit",
    "Overall_Performance",
    "Feedback_Score",
    "Performance_Score",
    "Course_Completion_Rate",
]


def _project(schema: T.StructType, names: list[str]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in names])


DIM_STUDENT_SCHEMA = _project(SILVER_SCHEMA, STUDENT_COLUMNS)
DIM_COURSE_SCHEMA = _project(SILVER_SCHEMA, COURSE_COLUMNS)
FACT_SCHEMA = _project(SILVER_SCHEMA, FACT_COLUMNS)

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_student": DIM_STUDENT_SCHEMA,
    "dim_course": DIM_COURSE_SCHEMA,
    "fact_student_performance": FACT_SCHEMA,
}
GOLD_KEYS: dict[str, list[str]] = {
    "dim_student": [STUDENT_KEY],
    "dim_course": [COURSE_KEY],
    "fact_student_performance": ENROLMENT_KEY,
}

# The 14 numeric fact columns whose default summary in the report model is a sum.
ADDITIVE_FACT_COLUMNS = [
    "Attendance_Rate",
    "Time_Spent_on_Course_hrs",
    "Assignments_Completed",
    "Quizzes_Completed",
    "Forum_Posts",
    "Messages_Sent",
    "Quiz_Average_Score",
    "Assignment_Average_Score",
    "Project_Score",
    "Extra_Credit",
    "Overall_Performance",
    "Feedback_Score",
    "Completion_Time_Days",
    "Performance_Score",
]

# Student attributes a decomposition tree may split on.
TREE_CANDIDATES = [
    "Preferred_Learning_Style",
    "Parent_Involvement",
    "Gender",
    "Demographic_Group",
    "Internet_Access",
    "Learning_Disabilities",
    "Language_Proficiency",
]

# Load-audit layout and the merge counters read from its metric map.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", S, False),
        T.StructField("run_seq", T.LongType(), False),
        T.StructField("batch_date", T.DateType(), False),
        T.StructField("operationMetrics", T.MapType(S, S), False),
    ]
)
METRIC_KEYS: list[tuple[str, str]] = [
    ("inserted", "numTargetRowsInserted"),
    ("updated", "numTargetRowsUpdated"),
    ("deleted", "numTargetRowsDeleted"),
    ("copied", "numTargetRowsCopied"),
]
