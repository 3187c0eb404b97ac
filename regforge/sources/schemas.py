"""Declared schemas of the record tables.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and formats, and lets the Parquet reader prune to the columns
a job uses.
"""

from pyspark.sql import types as T

RAW_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("visits_30d", T.IntegerType()),
    T.StructField("score", T.FloatType()),
    T.StructField("channel", T.StringType()),
    T.StructField("record_version", T.IntegerType()),
    T.StructField("notes", T.StringType()),
    T.StructField("target", T.DoubleType()),
])

INCOMING_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("visits_30d", T.IntegerType()),
    T.StructField("score", T.FloatType()),
    T.StructField("channel", T.StringType()),
    T.StructField("record_version", T.IntegerType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

#: Columns a training table must have.
REQUIRED_TRAINING_COLUMNS = ("id", "age", "income", "category", "target")
#: Columns the loader's guard asks for by default.
DEFAULT_REQUIRED_COLUMNS = ("id", "timestamp", "age", "income", "category", "target")
