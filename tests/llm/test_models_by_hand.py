"""The text models against plain versions of their formulas, on small made-up texts."""
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regforge.llm import language_id, suffix_tree
from regforge.llm.toxicity import fit_nonnegative_pu


def test_language_chances_are_those_of_counted_grams(spark):
    known = [("de", "Der Hund"), ("de", "die Katze, der Baum"), ("en", "the dog"), ("en", "The tree!"), ("en", None),
             ("it", "il cane")]
    asked = ["der", "Tree", "a cat", "il"]

    def grams(text):
        text = "".join(c.lower() if c.isalpha() else " " for c in text or "")
        return [text[at:at + n] for n in (1, 2, 3) for at in range(len(text) - n + 1)]

    counts = {name: Counter(g for lang, text in known if lang == name for g in grams(text)) for name, _ in known}

    def chances(text):
        total = {name: sum(lang == name for lang, _ in known) / len(known) * math.prod(
            (seen[g] + 1) / (seen.total() + language_id.BUCKETS) * 1e4 for g in grams(text)) for name, seen in counts.items()}
        best = max(total, key=total.get)
        return best, total[best] / sum(total.values())

    model = language_id.train_languages(spark.createDataFrame([*known, (None, "der der")], "lang string, text string"))
    found = language_id.predict_languages(spark.createDataFrame([(t,) for t in asked], "text string"), model, "text")
    for row in found.collect():
        name, chance = chances(row.text)
        assert row.lang_pred == name and row.score == pytest.approx(chance, abs=1e-4)


def test_positive_unlabelled_fit_has_the_least_risk_nearby():
    pick, prior = random.Random(3), 0.3
    toxic = np.array([k < 40 for k in range(200)])
    # Unlabelled texts hold toxic ones too, from number 40 to 87.
    words = [{f for f, share in enumerate([0.7, 0.5, 0.2] if k < 88 else [0.05, 0.3, 0.4]) if pick.random() < share}
             for k in range(200)]
    pairs = [(k, f) for k, found in enumerate(words) for f in sorted(found)]
    weights, bias = fit_nonnegative_pu(*np.array(pairs).T, toxic, 3, prior)

    def risk(weights, bias):
        chance = [1 / (1 + math.exp(-bias - sum(weights[f] for f in found))) for found in words]
        examples = [c for c, t in zip(chance, toxic) if t]
        others = [c for c, t in zip(chance, toxic) if not t]
        as_toxic = prior * sum(1 - c for c in examples) / len(examples)
        as_harmless = sum(others) / len(others) - prior * sum(examples) / len(examples)
        pull = 1e-4 * sum(w * w for w in weights) / 2 + 0.05 * (bias - math.log(prior / (1 - prior))) ** 2 / 2
        return as_toxic + max(0, as_harmless) + pull

    least = risk(weights, bias)
    for change in np.vstack([np.eye(4), -np.eye(4)]) * 0.3:
        assert risk(weights + change[:3], bias + change[3]) > least - 1e-4
    assert least < risk(np.zeros(3), math.log(prior / (1 - prior))) and weights[0] > weights[2]


def test_suffix_tree_scores_are_those_of_a_plain_tree(spark, documents_of):
    pick = random.Random(5)
    follows = {"a": "bc", "b": "ad", "c": "dd", "d": "ab", "e": "a"}
    texts = []
    for _ in range(80):
        words = [pick.choice("abcd")]
        while len(words) < 12:
            # After "a b", and only then, comes "c".
            words.append("c" if words[-2:] == ["a", "b"] else pick.choice(follows[words[-1]] + "e" * (pick.random() < 0.1)))
        texts.append(" ".join(words))
    asked = ["a b c d", "b b b", "", "d a b c e a", "a new word", "c d a b d"]

    ended = [[None, *text.split(), None] for text in texts]
    seen = Counter(tuple(s[at:at + n]) for s in ended for n in (1, 2, 3, 4) for at in range(len(s) - n + 1))
    for text in ended:
        seen[(None,)] -= 1  # the end before a text is no token
    followers = {}
    for sequence, count in seen.items():
        if len(sequence) > 1:
            followers.setdefault(sequence[:-1], {})[sequence[-1]] = count
    tokens, kinds = sum(c for s, c in seen.items() if len(s) == 1), sum(len(s) == 1 for s in seen)
    vocabulary = {s[0] for s in seen if len(s) == 1} | {w for text in asked for w in text.split()}
    tree = suffix_tree.learn_spelling(spark.createDataFrame([(s[0] or "",) for s in seen if len(s) == 1], "text string"))
    spelling = {r.key: 10 ** r.spelling for r in suffix_tree._spell(spark.createDataFrame(
        [(k, w or "", 0) for k, w in enumerate(vocabulary)], "key long, text string, count long"), tree).collect()}
    spelling = {w: spelling[k] for k, w in enumerate(vocabulary)}

    def chance(context, word):
        if not context:
            return (seen[(word,)] + kinds * spelling[word]) / (tokens + kinds)
        shorter = chance(context[1:], word)
        if not is_state(context):
            return shorter
        after = followers[context]
        n, t, r = sum(after.values()), len(after), sum(c > 1 for c in after.values())
        count = after.get(word, 0)
        return ((count if count > 1 else 0) + t * shorter) / (n + r)

    states = {}

    def is_state(context):
        if context not in states:
            after = followers.get(context, {})
            n, t, r = sum(after.values()), len(after), sum(c > 1 for c in after.values())
            gain = 0.0
            for word, c in after.items() if n >= suffix_tree.MIN_COUNT and r else ():
                shorter = chance(context[1:], word)
                # Each occurrence is foretold from the others; one of two leaves a single one, which counts as new.
                gain += c * math.log((t - 1) / (n + r - 1) if c == 1 else t / (n + r - 2) if c == 2
                                     else (c - 1 + t * shorter) / (n + r - 1) / shorter)
            states[context] = n >= suffix_tree.MIN_COUNT and r > 0 and gain >= suffix_tree.MIN_GAIN * n
        return states[context]

    def score(text):
        words = [None, *text.split(), None]
        return sum(math.log10(chance(tuple(words[max(0, at - 3):at]), words[at])) for at in range(1, len(words)))

    rows = [*enumerate(texts), *((1000 + k, text) for k, text in enumerate(asked))]
    found = suffix_tree.score_texts(documents_of(rows), F.col("doc_id") < 1000).collect()
    expected = {i: score(text) for i, text in rows}
    assert {len(context) for context, kept in states.items() if kept} >= {1, 2}
    assert {r.doc_id: r.score for r in found} == pytest.approx(expected, rel=1e-6)
