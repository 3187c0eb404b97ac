"""Exact duplicates by content-defined chunk recipes.

A text is cut into chunks where its own content says so, and each chunk is
replaced by a short identifier. The ordered identifier list, the recipe,
stands for the text in every comparison. Only texts whose recipe repeats
move between machines, once, to verify that no identifier stands for two
different chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from regforge.session import materialize, new_work_dir

#: A chunk ends at the first sentence end after 1,024 characters. A stretch
#: without one is cut after 4,096.
CHUNK_PATTERN = r"(?s).{1024,4095}?[.!?\n]|.{1,4096}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def _salted_digest(chunk: Column, draw: int) -> Column:
    return F.xxhash64(F.lit(draw), chunk)


def exact_duplicate_groups(documents: DataFrame,
                           identify: Callable[[Column, int], Column] = _salted_digest) -> DataFrame:
    """Group documents with identical texts.

    Returns one row per document: doc_id, keep_id (the largest doc_id of its
    group), group_size, kept (whether the document is that one) and
    text_sha256. A null text counts as empty, and texts are compared as they
    are. Rows that share both doc_id and text are one document and get the
    same answer. Rows without a doc_id count in group_size and stay, since no
    id tells them apart. Other columns are ignored.

    ``identify(chunk, draw)`` gives a chunk's identifier. If verification
    finds two different chunks under one identifier, all are drawn anew.
    """
    work = new_work_dir(documents.sparkSession, "exact-dedup")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    draw, clash = 0, True
    while clash:
        recipe = F.transform(chunks(F.col("text")), lambda chunk: identify(chunk, draw))
        recipes = materialize(
            texts.select("doc_id", recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256")),
            f"{work}/recipes-{draw}")
        groups = materialize(
            recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1"), f"{work}/groups-{draw}")
        repeated = materialize(groups.select(F.xxhash64("recipe").alias("key")), f"{work}/repeated-{draw}")
        pieces = (texts.withColumn("key", F.xxhash64(recipe))
                  .join(repeated, "key", "left_semi")
                  .select(F.explode(chunks(F.col("text"))).alias("chunk"))
                  .select(identify(F.col("chunk"), draw).alias("id"), "chunk").distinct())
        clash = not pieces.groupBy("id").count().where("count > 1").isEmpty()
        draw += 1
    own = F.col("doc_id")
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", F.coalesce("keep_id", own).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (own.isNull() | (own == F.coalesce("keep_id", own))).alias("kept"), "text_sha256"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without all but one of each group of equal texts; columns unchanged."""
    dropped = exact_duplicate_groups(documents).where("not kept").select("doc_id")
    dropped = materialize(dropped, f"{new_work_dir(documents.sparkSession, 'exact-dedup')}/dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
