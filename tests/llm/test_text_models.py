import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regforge.llm import queries
from regforge.llm.language_id import predict_languages, train_languages
from regforge.llm.suffix_tree import score_texts
from regforge.llm.text_scan import NOT_ALPHANUMERIC, scan_words
from regforge.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def test_word_hashes_tell_words_apart():
    texts = ["The the THE", None, "", "a-b", "É é x", "the" + " y" * 3, "w" * 300_000 + " the"]
    words = scan_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    assert list(words.bounds) == [0, 3, 3, 3, 5, 8, 12, 14]
    seen = [w.lower() if w.isascii() else w
            for w in ["the", "the", "the", "a", "b", "É", "é", "x", "the", "y", "y", "y", "w", "the"]]
    assert len(set(words.hashes.tolist())) == len(set(seen))
    assert words.hashes[0] == words.hashes[8] == words.hashes[13]


# The insults and labels below are made up for the test.
@pytest.fixture(scope="module")
def labelled(documents_of, spark):
    random.seed(4)
    rows, labels = [], []
    for k in range(600):
        words = [f"w{random.randrange(300)}" for _ in range(80)]
        toxic = k % 6 == 0
        if toxic:
            words[random.randrange(80)] = random.choice(["nitwit", "Dunce!", "oaf,"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    return documents_of(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_on_held_out_texts(labelled):
    documents, labels = labelled
    model = train_toxicity(documents.where("doc_id < 400"), labels.where("doc_id < 400"))
    rows = score_toxicity(documents.where("doc_id >= 400"), model, "doc_id").join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) >= 0.97 * len(rows)


def test_toxicity_of_odd_rows(labelled, documents_of):
    documents, labels = labelled
    odd = documents_of([(1, None), (None, ""), (1, "nitwit dunce oaf"), (2, "fine " * 100_000)])
    kept = drop_toxic(documents.unionByName(odd), labels)
    assert kept.schema == documents.schema and kept.where("text is null").count() == 1
    assert kept.where("text = 'nitwit dunce oaf'").count() == 0
    for some in (labels.limit(0), labels.where("toxic = 0")):
        assert drop_toxic(odd, some).count() == 4


def test_languages_of_held_out_and_odd_texts(spark, small_dir):
    documents = queries.read_table(spark, small_dir, "documents")
    model = train_languages(documents.where("doc_id % 3 > 0"))
    rows = predict_languages(documents.where("doc_id % 3 = 0"), model, "doc_id", "lang").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",), ("日本",)], "text string")
    found = predict_languages(odd, model, "text").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = train_languages(documents.limit(0))
    assert {r.lang_pred for r in predict_languages(odd, nothing).collect()} == {"und"}


def test_base_scores_match_brute_force_and_tree_learns(spark, small_dir, documents_of):
    table = [(r.doc_id, r.text) for r in queries.read_table(spark, small_dir, "documents").collect()]
    rows = table + [(None, "No id"), (5, None), (5, " "), (6, "ZZZ never seen\x00")]
    trains = F.col("doc_id") % 4 != 1
    found = score_texts(documents_of(rows), trains).collect()
    tokens = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    counts = Counter(w for i, words in tokens if i is not None and i % 4 != 1 for w in words)
    total = sum(counts.values())
    expected = sorted((str(i), len(words), sum(counts[w] > 0 for w in words), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 5))
                      for i, words in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found) == expected
    letters = sum(len(t or "") for _, t in rows)
    assert -letters * math.log10(256) / 2 < sum(r.score for r in found) < 0
    assert all(r.score < 0 for r in score_texts(documents_of(rows[:3]), F.lit(False)).collect())
    assert score_texts(documents_of(rows).limit(0), trains).count() == 0


def test_tree_prefers_text_like_its_training(documents_of):
    random.seed(9)
    sound = lambda: " ".join("".join(random.choice(["ka", "lo", "mi"]) for _ in range(7)) for _ in range(40))
    rows = [(k, sound()) for k in range(60)] + [(100, sound()), (101, sound()[::-1])]
    scores = {r.doc_id: r for r in score_texts(documents_of(rows), F.col("doc_id") < 60).collect()}
    assert scores[100].score > scores[101].score
    assert scores[100].score > len(rows[60][1]) * math.log10(1 / 7)  # better than guessing the letter


def test_tree_learns_which_word_follows_however_large_the_corpus(documents_of):
    random.seed(2)
    pairs = {f"first{k}": f"second{k}" for k in range(40)}
    filler = lambda n: [f"w{random.randrange(3000)}" for _ in range(n)]
    # Each pair makes up less than a 50,000th of the training words.
    rows = [(k, " ".join(filler(5000) + [w for a in pairs for w in (a, pairs[a], *filler(2))])) for k in range(12)]
    rows += [(k, " ".join(filler(5000))) for k in range(12, 120)]
    firsts = list(pairs)
    right = " ".join(w for a in firsts for w in (a, pairs[a]))
    wrong = " ".join(w for a, b in zip(firsts, firsts[1:] + firsts[:1]) for w in (a, pairs[b]))
    scores = {r.doc_id: r for r in score_texts(documents_of(rows + [(200, right), (201, wrong)]),
                                               F.col("doc_id") < 200).collect()}
    assert abs(scores[200].base_score - scores[201].base_score) < 1e-6
    assert scores[200].score > scores[201].score + 40
