"""The operators applied to the tables of a data folder.

Every query takes ``(spark, data_dir)``, reads its tables whole and returns
one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from regforge.llm import (
    conversation_trie, decontamination, exact_dedup, fingerprint_dedup, html_extraction, language_id, near_dedup,
    packing, suffix_tree, token_alignment, toxicity, url_filter,
)

#: Tokenizer file within the folder named by TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"
#: The two tokenizers there whose tokens are aligned.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

#: Hosts, with the paths on them, that pages are blocked or allowed by.
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder.

    Python workers also get this package's folder on their path, so that the
    queries run from a source checkout as well as from an installed package.
    """
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in [home, *paths] if p)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that packed sequences are written with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return fingerprint_dedup.fingerprint_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = decontamination.benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.coalesce(F.transform("items", lambda item: item.cast("string")), F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", decontamination.hit_words(F.col("spans")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("spans")).alias("contaminated"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of them."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(5, 0))
    labels = read_table(spark, data_dir, "labels").where(~_held_out(5, 0))
    model = toxicity.train_toxicity(documents.where("not held_out"), labels)
    return (toxicity.score_toxicity(documents, model, "doc_id", "held_out")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(4, 2))
    model = language_id.train_languages(documents.where("not held_out"))
    return language_id.predict_languages(documents, model, "doc_id", "held_out")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a suffix tree learned from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    return suffix_tree.score_texts(documents, ~_held_out(7, 2)).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of conversations, each with a digest of the ids that end there."""
    trie = conversation_trie.conversation_trie(turns, conversations)
    digests = conversation_trie.end_digests(trie.ends)
    none = F.sha2(F.lit(""), 256)
    return trie.nodes.join(digests, conversation_trie.PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual those overlaps are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]
    aligned = token_alignment.align_documents(read_table(spark, data_dir, "documents"), *files)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", groups).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
