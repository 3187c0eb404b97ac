import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from regforge.sources import files

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_json_corrupt_line_fails_fast_or_is_kept(spark, work_dir):
    path = os.path.join(work_dir, "in.json")
    with open(path, "w") as fh:
        fh.write('{"id": 1, "note": "ok", "x": 1.5}\n{"id": 2, "note": \n')  # made-up broken line
    with pytest.raises(Exception):
        files.scan_json(spark, path, SCHEMA).collect()
    rows = files.scan_json(spark, path, SCHEMA, mode="PERMISSIVE").collect()
    assert len(rows) == 2 and rows[1]["_corrupt_record"] is not None


def test_csv_round_trip_keeps_awkward_text(spark, work_dir):
    # Made-up notes holding separators, quotes, tabs and line breaks.
    rows = [(1, 'a, "quoted"\tvalue', 1.0), (2, "two\nlines", None), (3, None, float("nan"))]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(work_dir, "out.csv")
    df.write.options(header="true", quote='"', escape='"', nullValue="").csv(path)
    back = sorted(files.scan_csv(spark, path, SCHEMA).collect(), key=lambda r: r.id)
    assert [r.note for r in back] == ['a, "quoted"\tvalue', "two\nlines", None]
    assert back[1].x is None and back[2].x != back[2].x


def test_suffix_dispatch_is_case_sensitive():
    assert files.reader_for("a/b.csv") == "csv"
    assert files.reader_for("a/b.CSV") == "table"
    assert files.reader_for("a/b.parquet") == "parquet"
    assert files.reader_for("a/b.json") == "json"
    assert files.reader_for("a/b") == "table"


def test_schema_guard_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "id int, Age int")
    with pytest.raises(files.SchemaError) as err:
        files.validate_schema(df, ["id", "age", "target"])
    assert "age" in str(err.value) and "target" in str(err.value)
    assert files.validate_schema(df, ["id"]) is df


def test_overwrite_refuses_to_replace_its_own_input(spark, work_dir):
    path = os.path.join(work_dir, "t")
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    with pytest.raises(ValueError):
        files.sink_overwrite(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 1


def test_default_format_without_path_uses_configured_one(spark, work_dir):
    path = os.path.join(work_dir, "table")
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    assert files.scan_default_format(spark, configured_path=path).count() == 1
    with pytest.raises(ValueError):
        files.scan_default_format(spark)
    with pytest.raises(AnalysisException):
        files.scan_default_format(spark, os.path.join(work_dir, "missing.parquet")).count()
