"""Keyed feature tables on plain Parquet folders.

A table lives under ``<root>/<name>`` and deals its rows into buckets by a hash
of the key. A version is an entry in the version log (``_versions``) that names
the folder of each bucket; the current version is the greatest logged one. An
upsert rewrites only the buckets that hold updated keys, and the next version
shares all others with the one before. Nothing is ever deleted or overwritten:
a failed write leaves the previous version current, and older versions stay
readable, so a scoring run can be repeated on the features it had.

Each write computes its rows once: the new buckets are written, their keys are
checked on the written files (a scan of the key columns only), and only then is
the version published. Otherwise the write fails with an error naming the
problem and the table is unchanged.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regforge.operators.cleaning import latest_by_key
from regforge.session import materialize

#: Buckets of a new table. Large tables want as many as keep one near a file's size.
BUCKETS = 16
_BUCKET = "__bucket"
_VERSION = "version int, schema string, buckets array<string>"


def latest_logged(spark: SparkSession, log_path: str, schema: str, version: int | None = None) -> Row | None:
    """The entry of an append-only log with the greatest version, or with the given one."""
    try:
        log = spark.read.schema(schema).json(log_path)
        return (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def log_version(spark: SparkSession, log_path: str, schema: str, *entry) -> None:
    """Append one entry to a version log (a new small file; nothing replaced)."""
    spark.createDataFrame([entry], schema).coalesce(1).write.mode("append").json(log_path)


class FeatureTableError(ValueError):
    """The frame cannot be stored as a keyed table (or the table is missing)."""


class FeatureTable:
    """A named, keyed feature table with versioned writes."""

    def __init__(self, spark: SparkSession, root: str, name: str,
                 keys: Sequence[str] = ("id",), buckets: int = BUCKETS):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.path = f"{root.rstrip('/')}/{name}"
        self.buckets = buckets
        self.version: int | None = None
        self._log = f"{self.path}/_versions"

    # -- versions ----------------------------------------------------------
    def at(self, version: int) -> FeatureTable:
        """The table as it was at a version, for reading."""
        pinned = copy.copy(self)
        pinned.version = version
        return pinned

    def _entry(self) -> Row | None:
        return latest_logged(self.spark, self._log, _VERSION, self.version)

    def current_version(self) -> int | None:
        """The current version number, or None when the table does not exist."""
        row = self._entry()
        return None if row is None else int(row["version"])

    def exists(self) -> bool:
        return self.current_version() is not None

    def _bucket(self, buckets: int) -> Column:
        """A key's bucket; the key's type doesn't matter."""
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(buckets)).cast("int")

    def _rows(self, entry: Row, only: set[int] | None = None) -> DataFrame:
        """The rows of a version, or of some of its buckets."""
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        folders = [f"{self.path}/{folder}/{_BUCKET}={k}" for k, folder in enumerate(entry["buckets"])
                   if folder and (only is None or k in only)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _publish(self, df: DataFrame, before: Row | None = None, replaced: set[int] | None = None) -> int:
        """Write ``df`` in buckets, check its keys, and log the next version.

        Buckets of the version ``before`` that are not ``replaced`` stay as they are.
        """
        if self.version is not None:
            raise FeatureTableError(f"{self.name}: an earlier version is read-only")
        current = self._entry()
        version = 1 if current is None else current["version"] + 1
        count = self.buckets if before is None else len(before["buckets"])
        folder = f"w{version:06d}-{uuid.uuid4().hex[:8]}"
        (df.withColumn(_BUCKET, self._bucket(count)).hint("rebalance", _BUCKET)
         .write.mode("errorifexists").partitionBy(_BUCKET).parquet(f"{self.path}/{folder}"))
        written = self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")
        self.check_keys(written)
        filled = {row[0] for row in written.select(self._bucket(count)).distinct().collect()}  # as many as buckets
        kept = [None] * count if before is None else before["buckets"]
        buckets = [folder if k in filled else None if replaced is None or k in replaced else kept[k] for k in range(count)]
        log_version(self.spark, self._log, _VERSION, version, df.schema.json(), buckets)
        return version

    # -- checks --------------------------------------------------------------
    def check_keys(self, df: DataFrame) -> None:
        """Fail when a key is NULL or repeated (one grouped pass over the keys)."""
        missing = [k for k in self.keys if k not in df.columns]
        if missing:
            raise FeatureTableError(f"{self.name}: key columns missing: {', '.join(missing)}")
        any_null = F.lit(False)
        for k in self.keys:
            any_null = any_null | F.col(k).isNull()
        row = (df.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("_c"))
               .agg(F.coalesce(F.sum(F.when(any_null, F.col("_c"))), F.lit(0)).alias("null_keys"),
                    F.count_if(~any_null & (F.col("_c") > 1)).alias("repeated_keys"))
               .first())
        problems = []
        if row["null_keys"]:
            problems.append(f"{row['null_keys']} rows with a NULL key")
        if row["repeated_keys"]:
            problems.append(f"{row['repeated_keys']} keys occurring more than once")
        if problems:
            raise FeatureTableError(f"{self.name}: " + "; ".join(problems))

    # -- writes --------------------------------------------------------------
    def create(self, df: DataFrame) -> str:
        """Create the table from ``df``; returns its name."""
        if self.exists():
            raise FeatureTableError(f"{self.name}: table already exists")
        missing = [k for k in self.keys if k not in df.columns]
        if missing:
            raise FeatureTableError(f"{self.name}: key columns missing: {', '.join(missing)}")
        self._publish(df)
        return self.name

    def overwrite(self, df: DataFrame) -> int:
        """Replace the whole contents with ``df`` (a new version)."""
        return self._publish(df)

    def _upserted(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        """Stored rows with updated ones in their place; one full outer join on the key."""
        supplied = [c for c in updates.columns if c not in self.keys]
        new_cols = [c for c in supplied if c not in stored.columns]
        u = updates.select(*self.keys, *[F.col(c).alias(f"__u_{c}") for c in supplied], F.lit(True).alias("__hit"))
        values = [F.when(F.col("__hit"), F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) if c in supplied else F.col(c)
                  for c in stored.columns]
        return stored.join(u, self.keys, "full_outer").select(*values, *[F.col(f"__u_{c}").alias(c) for c in new_cols])

    def merge(self, updates: DataFrame, order: Sequence[str] | None = None,
              drop: Sequence[str] = ()) -> int:
        """Upsert ``updates`` by key and publish the result as a new version.

        Per key only the last update counts (greatest ``order`` tuple). A key
        with an update takes every supplied column from it, NULL included,
        and keeps its stored columns that the update does not carry; a key
        without one keeps its row, with NULL in columns new to the table.
        ``drop`` names update columns that are not stored (such as an update
        id). Creates the table when it does not exist yet.

        Only buckets with updated keys are read and written again.
        """
        if order:
            updates = latest_by_key(updates, self.keys, order)
        updates, entry = updates.drop(*drop), self._entry()
        if entry is None:
            return self._publish(updates)
        updates = materialize(updates, f"{self.path}/_updates/{uuid.uuid4().hex[:12]}")
        touched = {row[0] for row in updates.select(self._bucket(len(entry["buckets"]))).distinct().collect()}
        return self._publish(self._upserted(self._rows(entry, touched), updates), entry, touched)

    # -- reads ---------------------------------------------------------------
    def read(self, features: Sequence[str] | None = None) -> DataFrame:
        """All columns, or the keys followed by the named features."""
        entry = self._entry()
        if entry is None:
            raise FeatureTableError(f"{self.name}: table does not exist")
        df = self._rows(entry)
        if features:
            return df.select(*self.keys, *features)
        return df

    def latest(self, requested: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
        """The current row of each requested key, once per key.

        A left semi join: repeated requests do not repeat rows, and unknown
        keys give none. Adaptive execution broadcasts the request side when
        its measured size is small.
        """
        keys = requested.select(*self.keys)
        return self.read(features).join(keys, self.keys, "left_semi")
