import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from regforge.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from regforge.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def _texts(seed, count, words=60):
    random.seed(seed)
    return [" ".join(f"w{random.randrange(5000)}" for _ in range(words)) for _ in range(count)]


def test_exact_groups_match_brute_force(documents_of):
    long_text = "A sentence that repeats. " * 2000
    rows = [(1, "a"), (2, "a "), (3, None), (4, ""), (5, "a"), (6, long_text), (7, long_text), (8, long_text + "x")]
    found = {r.doc_id: r for r in exact_duplicate_groups(documents_of(rows)).collect()}
    for doc_id, text in rows:
        same = [other for other, t in rows if (t or "") == (text or "")]
        row = found[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_clashing_chunk_identifiers_are_drawn_again(documents_of):
    draws = []

    def weak_first(chunk, draw):
        draws.append(draw)
        return F.length(chunk) if draw == 0 else F.xxhash64(chunk)

    found = exact_duplicate_groups(documents_of([(1, "abc"), (2, "abd"), (3, "abc")]), weak_first)
    assert sorted((r.doc_id, r.keep_id) for r in found.collect()) == [(1, 3), (2, 2), (3, 3)]
    assert max(draws) == 1


def test_exact_duplicates_of_rows_without_id_and_empty_table(documents_of):
    rows = documents_of([(None, "a"), (None, "a"), (1, "a"), (2, "b"), (2, "b")])
    assert drop_exact_duplicates(rows).count() == 5
    assert drop_exact_duplicates(rows).columns == rows.columns
    assert exact_duplicate_groups(rows.limit(0)).count() == 0


def _components(rows):
    """Smallest doc_id reachable, by comparing all pairs."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = {i: low if p == high else p for i, p in parent.items()}
    return {i: (len(sets[i]), parent[i], parent[i] == i) for i in sets}


def test_near_groups_match_brute_force(documents_of):
    random.seed(3)
    rows = list(enumerate(_texts(1, 40)))
    for doc_id, text in enumerate(_texts(2, 6), start=100):
        for copy in range(12):  # copies with up to two changed words, some alike only through others
            words = text.split()
            for _ in range(copy % 3):
                words[random.randrange(len(words))] = "changed"
            rows.append((doc_id * 100 + copy, " ".join(words)))
    rows += [(90000, "Short text"), (90001, "short TEXT"), (90002, None), (90003, " \n"), (90004, "")]
    expected = _components(rows)
    for region_rows in (500, 4):  # small regions force deeper prefixes
        found = near_duplicate_groups(documents_of(rows), region_rows=region_rows).collect()
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
        if region_rows == 500:
            assert got == expected
        else:
            assert sum(got[i] != expected[i] for i in got) <= 2
        assert len(found) == len(rows)


def test_thousands_of_differing_copies_are_all_compared(documents_of):
    # Made-up copies of one text, each word replaced by one of its own with chance 0.1.
    count, words = 3000, 200
    stays = np.random.default_rng(7).random((count, words)) >= 0.1
    rows = [(i, " ".join(f"w{k}" if same else f"x{i}-{k}" for k, same in enumerate(row)))
            for i, row in enumerate(stays)]
    both = stays.astype(np.float32) @ stays.T.astype(np.float32)
    linked = (both >= 0.75 * (2 * words - both)) | np.eye(count, dtype=bool)
    expected, before = np.arange(count), None
    while before is None or (expected != before).any():
        before, expected = expected, np.where(linked, expected, count).min(axis=1)
    found = near_duplicate_groups(documents_of(rows), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected.tolist()))


def test_near_duplicates_keep_rows_without_id_or_text(documents_of):
    text = _texts(5, 1)[0]
    rows = documents_of([(None, text), (None, text), (4, text), (9, text), (5, None), (6, "")])
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["4", "5", "6", "None", "None"]
    assert near_duplicate_groups(rows.limit(0)).count() == 0
