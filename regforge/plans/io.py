"""Reading and writing jobs: Parquet scans, the load guard and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regforge.plans.tables import read_table, table_path
from regforge.session import new_work_dir
from regforge.sources import files
from regforge.sources.batch_output import BatchOutput
from regforge.sources.schemas import DEFAULT_REQUIRED_COLUMNS


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records with their stored schema."""
    return files.scan_parquet(spark, table_path(data_dir, "raw_records"))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records, after checking the loader's required columns."""
    return files.validate_schema(read_table(spark, data_dir, "raw_records"),
                                 DEFAULT_REQUIRED_COLUMNS)


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests written over an output folder (twice), read back."""
    out = new_work_dir(spark, "sink-overwrite")
    requests = read_table(spark, data_dir, "score_requests")
    files.sink_overwrite(requests, out)
    files.sink_overwrite(requests, out)
    return spark.read.parquet(out)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log appended to an empty output, batch by batch id, and read back."""
    log = read_table(spark, data_dir, "prediction_log")
    out = new_work_dir(spark, "sink-append")
    output = BatchOutput(spark, out)
    output.append(log)
    return output.read()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

RAW_RECORDS_SQL = "SELECT * FROM raw_records"
SCORE_REQUESTS_SQL = "SELECT * FROM score_requests"
PREDICTION_LOG_SQL = "SELECT * FROM prediction_log"
