"""File readers and writers, the load guard, and replay-safe sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regforge.sources.schemas import DEFAULT_REQUIRED_COLUMNS

#: CSV options matching RFC 4180 quoting: text holding separators, quotes or
#: line breaks is quoted, quotes are doubled, NULL is an empty unquoted field.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "", "mode": "FAILFAST"}


class SchemaError(ValueError):
    """A table lacks required columns."""


# --------------------------------------------------------------------------
# Readers
# --------------------------------------------------------------------------

def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header line: declared types when a schema is given,
    inferred types (numbers, timestamps) otherwise."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet with its stored schema (or a declared subset of it)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              mode: str = "FAILFAST", corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON Lines, one object per line, with declared or inferred types.

    A malformed line is never dropped silently: ``FAILFAST`` (the default)
    raises, ``PERMISSIVE`` keeps its text in ``corrupt_column`` (which the
    declared schema then gains).
    """
    reader = spark.read.option("mode", mode).option("allowNonNumericNumbers", "true")
    if mode == "PERMISSIVE":
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
        if schema is not None and corrupt_column not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def reader_for(path: str) -> str:
    """Format chosen by the path's suffix (case-sensitive), or ``table``."""
    for suffix in ("csv", "parquet", "json"):
        if path.endswith(f".{suffix}"):
            return suffix
    return "table"


def scan_default_format(spark: SparkSession, path: str | None = None,
                        configured_path: str | None = None, table_format: str = "parquet",
                        schema: T.StructType | None = None) -> DataFrame:
    """Load ``path`` (or the configured one) with the reader its suffix names.

    ``.csv``, ``.parquet`` and ``.json`` pick those readers; any other path is
    read in ``table_format`` (Parquet unless another table format, such as
    Delta, is installed and requested).
    """
    path = path or configured_path
    if not path:
        raise ValueError("no path given and no configured source path")
    kind = reader_for(path)
    if kind == "csv":
        return scan_csv(spark, path, schema)
    if kind == "parquet":
        return scan_parquet(spark, path, schema)
    if kind == "json":
        return scan_json(spark, path, schema)
    reader = spark.read.format(table_format)
    if schema is not None and table_format != "delta":
        reader = reader.schema(schema)
    return reader.load(path)


def validate_schema(df: DataFrame,
                    required: Sequence[str] = DEFAULT_REQUIRED_COLUMNS) -> DataFrame:
    """Pass ``df`` on unchanged if every required column is present.

    Names compare exactly and case-sensitively; extra columns are fine and
    types are not checked. Otherwise raises :class:`SchemaError` naming every
    missing column.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")
    return df


# --------------------------------------------------------------------------
# Writers
# --------------------------------------------------------------------------

def _reads_from(df: DataFrame, path: str) -> bool:
    prefix = path.rstrip("/") + "/"
    return any(f.replace("file://", "").startswith(prefix.replace("file://", ""))
               or f.startswith(prefix) for f in df.inputFiles())


def sink_overwrite(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with ``df`` as Parquet.

    Refuses a frame that reads from the folder being replaced: Spark would
    delete the input before reading it.
    """
    if _reads_from(df, path):
        raise ValueError(f"cannot overwrite {path}: the frame being written reads from it")
    df.write.mode("overwrite").parquet(path)


def sink_append_batch(df: DataFrame, path: str, commit_id: int,
                      commit_col: str = "commit_id") -> None:
    """Append one commit so that writing it again replaces only itself.

    The rows land in their own ``commit_col=<id>`` partition, written with
    dynamic partition overwrite: earlier commits are never touched, and a
    replayed commit (as ``foreachBatch`` may do after a failure) overwrites
    its own partition instead of adding duplicates. ``commit_col`` may be a
    column the rows already carry (a stream's batch id, for instance); it is
    then set to ``commit_id``.
    """
    out = df.withColumn(commit_col, F.lit(commit_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(commit_col).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 commit_col: str = "commit_id") -> DataFrame:
    """Read a commit-partitioned folder back in its declared column order."""
    fields = list(schema.fields)
    if commit_col not in schema.fieldNames():
        fields.append(T.StructField(commit_col, T.LongType()))
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*schema.fieldNames())


def sink_json_record(df: DataFrame, path: str) -> None:
    """Write a small record frame as JSON Lines, replacing earlier output.

    Numbers stay JSON numbers and the record (a handful of rows) becomes a
    single file.
    """
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)
