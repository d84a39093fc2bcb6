"""Column lists, types and fixed values shared by the whole package."""

from pyspark.sql import types as T

# Text values a check post writes for "no value"; compared exactly.
NULL_MARKERS = ["", "NA", "N/A", "NaN", "NULL", "None"]

# The fifteen text fields of a delivered CSV stop log, in file order.
RAW_FIELDS = [
    "stop_date", "stop_time", "country_name", "driver_gender", "driver_age",
    "driver_race", "violation_raw", "violation", "search_conducted",
    "search_type", "stop_outcome", "is_arrested", "stop_duration",
    "drugs_related_stop", "vehicle_number",
]

# Delivery metadata carried next to the CSV fields.
BATCH_FIELDS = ["batch_file", "batch_line", "received_at"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_FIELDS]
    + [
        T.StructField("batch_file", T.StringType(), True),
        T.StructField("batch_line", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

FLAG_FIELDS = ["search_conducted", "is_arrested", "drugs_related_stop"]

# Values given to missing categories by cleaning.
FILL_DEFAULTS = {
    "search_type": "No_search",
    "driver_gender": "Unknown",
    "driver_race": "Unknown",
    "violation": "Other",
}

LEDGER_SCHEMA = T.StructType([
    T.StructField("stop_date", T.DateType(), True),
    T.StructField("stop_time", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("driver_gender", T.StringType(), True),
    T.StructField("driver_age", T.IntegerType(), True),
    T.StructField("violation", T.StringType(), True),
    T.StructField("search_conducted", T.BooleanType(), True),
    T.StructField("search_type", T.StringType(), True),
    T.StructField("stop_outcome", T.StringType(), True),
    T.StructField("is_arrested", T.BooleanType(), True),
    T.StructField("stop_duration", T.StringType(), True),
    T.StructField("drug_related_stop", T.BooleanType(), True),
    T.StructField("vehicle_number", T.StringType(), True),
    T.StructField("driver_race", T.StringType(), True),
])

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# The five fields a past stop must share with a request to be in its cohort,
# in the order used for wildcard bit masks (first key = highest bit).
COHORT_KEYS = ["driver_gender", "driver_age", "search_conducted", "stop_duration", "drug_related_stop"]

# Answers given when a request's cohort is empty.
FALLBACK_OUTCOME = "Warning"
FALLBACK_VIOLATION = "Speeding"

# Placeholder plate used for vehicles without registration.
UNREGISTERED_PLATE = "UNREGISTERED"
