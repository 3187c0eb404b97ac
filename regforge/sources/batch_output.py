"""An output table that grows batch by batch and can be compacted while it is read.

Rows lie in Parquet folders, each of one month. The log (``_log``) says which folders
count: an append writes its rows first and then adds one log entry, and a
compaction adds one entry that names the new folders and the ones they
replace. So readers see a batch whole or not at all, and the files before or
after a compaction, never a mixture. What a broken-off run wrote is not in the
log and stays unseen. The ids of all batches are kept beside the rows, so
appending a batch again is noticed without reading the output.

Nothing is deleted: plans that still read replaced files can finish.
``replaced_folders`` lists what may go once no reader is left.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Smaller files are merged.
FILE_BYTES = 128 << 20
_MONTH, _PART = "__month", "__part"
_LOG = "schema string, added array<string>, removed array<string>"


class BatchOutput:
    """Rows with a batch id and a time, appended by one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, batch_col: str = "batch_id", time_col: str = "scored_at"):
        self.spark, self.path = spark, path.rstrip("/")
        self.batch_col, self.time_col = batch_col, time_col

    # -- log -----------------------------------------------------------------
    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).json(f"{self.path}/_log")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], _LOG)
            raise

    def _commit(self, schema: T.StructType, added: list[str], removed: list[str]) -> None:
        entry = self.spark.createDataFrame([(schema.json(), added, removed)], _LOG)
        entry.coalesce(1).write.mode("append").json(f"{self.path}/_log")

    def _folders(self, kind: str) -> list[str]:
        """Folders of ``rows`` or ``ids`` that count now. Compaction keeps them few."""
        removed = self._log().select(F.explode("removed").alias("folder"))
        live = self._log().select(F.explode("added").alias("folder")).join(removed, "folder", "left_anti")
        return [row[0] for row in live.where(F.col("folder").startswith(f"{kind}/")).orderBy("folder").collect()]

    def replaced_folders(self) -> list[str]:
        """Folders that compactions have replaced."""
        return [f"{self.path}/{row[0]}" for row in self._log().select(F.explode("removed")).collect()]

    # -- rows ----------------------------------------------------------------
    def _month(self) -> Column:
        return F.date_trunc("month", self.time_col).cast("date")

    def _load(self, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self._log().first()["schema"]))
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _write(self, rows: DataFrame, part: Column) -> list[str]:
        """Write rows in one folder per month and part; returns the folders."""
        run = f"rows/{uuid.uuid4().hex[:12]}"
        places = [F.coalesce(self._month().cast("string"), F.lit("none")).alias(_MONTH), part.cast("string").alias(_PART)]
        (rows.select("*", *places).repartition(_MONTH, _PART)
         .write.partitionBy(_MONTH, _PART).parquet(f"{self.path}/{run}"))
        written = self.spark.read.schema(f"{_MONTH} string, {_PART} string").parquet(f"{self.path}/{run}")
        return [f"{run}/{_MONTH}={r[0]}/{_PART}={r[1]}" for r in written.distinct().collect()]

    def _write_ids(self, ids: DataFrame) -> str:
        folder = f"ids/{uuid.uuid4().hex[:12]}"
        ids.sort(self.batch_col).write.parquet(f"{self.path}/{folder}")
        return folder

    def _ids(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """All rows of all batches appended so far."""
        folders = self._folders("rows")
        if not folders:
            raise FileNotFoundError(f"nothing was appended to {self.path}")
        return self._load(folders)

    def append(self, rows: DataFrame, part: Column | None = None) -> None:
        """Append the rows of those batches that the output doesn't hold yet.

        Any number of batches goes in at once, and either all of them or none
        become visible. Each month gets one file, or one per value of ``part``.
        """
        known, schema = self._folders("ids"), rows.schema
        if known:
            first, last = rows.agg(F.min(self.batch_col), F.max(self.batch_col)).first()
            ids = self._ids(known).where(F.col(self.batch_col).between(first, last))
            rows = rows.join(ids, self.batch_col, "left_anti").select(schema.names)
        written = self._write(rows, F.lit(0) if part is None else part)
        if written:
            ids = self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in written])
            self._commit(schema, [*written, self._write_ids(ids.select(self.batch_col).distinct())], [])

    # -- compaction ----------------------------------------------------------
    def _files(self, folders: list[str]) -> DataFrame:
        """Month, folder, size and rows of every file."""
        file = F.col("_metadata.file_path")
        return (self._load(folders).groupBy(self._month().alias("month"), file.alias("file"), F.col("_metadata.file_size").alias("bytes"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("folder", F.regexp_extract("file", "(rows/[^/]+/[^/]+/[^/]+)/[^/]+$", 1)))

    def compact(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Merge each month's small files, if it has several.

        Readers and appends go on meanwhile. Returns one row per month: month,
        rows, batches, files_before and files_after.
        """
        before = self._folders("rows")
        small = self._files(before).where(F.col("bytes") < file_bytes)
        crowded = small.groupBy("month").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")).where("files > 1")
        crowded = {row["month"]: row["bytes"] for row in crowded.collect()}  # one entry per month
        in_crowded = reduce(or_, [F.col("month").eqNullSafe(F.lit(month)) for month in crowded], F.lit(False))
        merged = [row[0] for row in small.where(in_crowded).select("folder").distinct().collect()]
        after = before
        if merged:
            # A quarter more per file, so that none falls short of the size.
            parts = F.coalesce(*[F.when(self._month().eqNullSafe(F.lit(month)), max(1, int(size / 1.25 // file_bytes)))
                                 for month, size in crowded.items()], F.lit(1))
            rows = self._load(merged)
            added, ids = self._write(rows, F.pmod(F.xxhash64(*rows.columns), parts)), self._folders("ids")
            self._commit(rows.schema, [*added, self._write_ids(self._ids(ids).coalesce(1))], [*merged, *ids])
            after = [folder for folder in before if folder not in set(merged)] + added

        def count(folders: list[str], name: str) -> DataFrame:
            return self._files(folders).groupBy("month").agg(F.count(F.lit(1)).alias(name), F.sum("rows").alias("rows"))

        batches = self._load(after).groupBy(self._month().alias("month")).agg(F.countDistinct(self.batch_col).alias("batches"))
        return (count(before, "files_before").drop("rows").join(count(after, "files_after"), "month").join(batches, "month")
                .select("month", "rows", "batches", "files_before", "files_after"))
