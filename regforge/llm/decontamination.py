"""Benchmark decontamination by word n-grams.

Finds every passage of ``window`` words or more that a document repeats from
a test set. The test set's n-grams go to every task as a hash set, and
documents are scanned where they lie. A first scan probes only word runs
laid end to end, half a window long: any full window holds one of them, so
only documents with a hit need the full comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from regforge.session import materialize, new_work_dir

#: Largest number of test-set n-grams sent to every task. A larger set is
#: joined by shuffle.
BROADCAST_NGRAMS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The text's words with one space between them, upper case kept."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _SEPARATORS, " "))


def _words(text: Column) -> Column:
    """The text's words, A-Z lower-cased."""
    spaced = F.translate(_spaced(text), _UPPER, _UPPER.lower())
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def _windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words, with its start and end position."""
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0))),
                      lambda at: at + length <= F.size(words))
    return F.transform(starts, lambda at: F.struct(
        at.alias("start"), (at + length).alias("end"),
        F.array_join(F.slice(words, at + 1, F.lit(length)), " ").alias("words")))


def _probe_words(length: int) -> int:
    """Run length of which any ``length`` consecutive words hold a whole run."""
    return (length + 1) // 2


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _small(ngrams: DataFrame) -> DataFrame:
    """Marked for broadcast if within the bound."""
    return F.broadcast(ngrams) if ngrams.count() <= BROADCAST_NGRAMS else ngrams


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Where each document repeats passages of the benchmark.

    Returns one row per document: doc_id, n_words, spans (word ranges covered
    by passages, merged and in order; ``end`` is excluded) and items (the
    item_ids whose passages occur). spans and items are null where none do.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. A passage is any ``window`` consecutive words of an item. An
    item with fewer words is one passage, and one without words has none.
    Null texts have no words. Rows with repeated or missing ids are each
    judged by their own text. Other columns are ignored.
    """
    work = new_work_dir(documents.sparkSession, "decontamination")
    items = materialize(
        benchmark.select("item_id", _words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
        .withColumn("length", F.least(F.size("item_words"), F.lit(window))), f"{work}/items")
    lengths = sorted(row.length for row in items.select("length").distinct().collect()) or [window]
    passages = materialize(
        _union([items.where(F.col("length") == n)
                .select("item_id", "length", F.explode(_windows(F.col("item_words"), n)["words"]).alias("words"))
                for n in lengths])
        .groupBy("length", "words").agg(F.collect_set("item_id").alias("item_ids")), f"{work}/passages")
    probe_sizes = sorted({_probe_words(n) for n in lengths})
    probes = materialize(
        _union([passages.where(F.col("length").isin([n for n in lengths if _probe_words(n) == size]))
                .select(F.explode(_windows(F.split(F.lower("words"), " "), size)["words"]).alias("run"))
                for size in probe_sizes]).select(F.xxhash64("run").alias("probe")).distinct(), f"{work}/probes")

    # Rows are told apart by id and text, so that missing and repeated ids do no harm.
    texts = documents.select("doc_id", "text", F.struct(
        F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("digest")).alias("row"))
    runs = F.concat(*(F.regexp_extract_all("spaced", F.lit(f"[^ ]++(?: [^ ]++){{{size - 1}}}"), F.lit(0))
                      for size in probe_sizes))
    spaces = F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit("")))
    scanned = materialize(
        texts.select("doc_id", "row", F.lower(_spaced(F.col("text"))).alias("spaced"))
        .select("doc_id", "row", F.when(F.col("spaced") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
                F.transform(runs, lambda run: F.xxhash64(run)).alias("probes")), f"{work}/scanned")
    suspects = materialize(
        scanned.select("row", F.explode("probes").alias("probe")).join(_small(probes), "probe", "left_semi")
        .select("row").distinct(), f"{work}/suspects")

    windows = (texts.join(suspects, "row", "left_semi").select("row", _words(F.col("text")).alias("doc_words"))
               .select("row", F.explode(F.concat(*(_windows(F.col("doc_words"), n) for n in lengths))).alias("w"))
               .select("row", "w.*"))
    found = (windows.join(_small(passages), "words").groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("items")))
    merged = F.expr("""aggregate(found, slice(found, 1, 0), (spans, w) ->
        if(size(spans) > 0 and element_at(spans, -1).end >= w.start,
           concat(slice(spans, 1, size(spans) - 1),
                  array(named_struct('start', element_at(spans, -1).start,
                                     'end', greatest(element_at(spans, -1).end, w.end)))),
           concat(spans, array(w))))""")
    found = materialize(found.select("row", merged.alias("spans"), "items"), f"{work}/found")
    return scanned.select("doc_id", "row", "n_words").join(found, "row", "left").drop("row")


def hit_words(spans: Column) -> Column:
    """Number of words that the spans cover; 0 for null."""
    return F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0))


def is_contaminated(n_words: Column, spans: Column, percent: int = 5) -> Column:
    """Whether passages cover at least ``percent`` of the document's words."""
    return (hit_words(spans) > 0) & (100 * hit_words(spans) >= percent * n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                      percent: int = 5) -> DataFrame:
    """The documents of which passages cover less than ``percent`` of the words; columns unchanged.

    Rows without a doc_id stay.
    """
    dropped = (benchmark_passages(documents, benchmark, window)
               .where(is_contaminated(F.col("n_words"), F.col("spans"), percent)).select("doc_id"))
    dropped = materialize(dropped, f"{new_work_dir(documents.sparkSession, 'decontamination')}/dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
