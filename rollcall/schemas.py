"""Fixed schemas of the landing tables and of the tables this library writes."""

from pyspark.sql import types as T

EXPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

DETAIL = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("session_day_of_week", T.StringType()),
    T.StructField("attended", T.LongType()),
])

DETAIL_COLUMNS = [f.name for f in DETAIL.fields]
MEMBER_KEY = ["team_id", "name"]
DETAIL_KEY = ["team_id", "name", "session_name", "session_date"]
SUMMARY_KEY = ["team_id", "session_name", "session_date", "session_day_of_week"]

LEDGER = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

NAME_MAPPINGS = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw_session_name", T.StringType()),
    T.StructField("parsed_session_name", T.StringType()),
])

SESSION_TYPES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

LOOKUP = T.StructType([
    T.StructField("lookup", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SUGGESTION_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

REVIEW_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("suggested", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("decided_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "export_files": EXPORT_FILES,
    "sheet_rows": SHEET_ROWS,
    "attendance_history": DETAIL,
    "processed_files": LEDGER,
    "name_mappings": NAME_MAPPINGS,
    "session_types": SESSION_TYPES,
    "suggestion_responses": SUGGESTION_RESPONSES,
    "review_decisions": REVIEW_DECISIONS,
}
