import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from regforge.llm import fingerprint_dedup


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, most=4):
    """Smallest reachable id of each (id, fingerprint), comparing all pairs."""
    ids = sorted({doc_id for doc_id, _ in prints})
    parent = {doc_id: doc_id for doc_id in ids}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for k, (a, x) in enumerate(prints):
        for b, y in prints[k + 1:]:
            if (x ^ y).bit_count() <= most:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: root(doc_id) for doc_id in ids}


def made_up_texts():
    """Made-up texts: unlike ones, many light edits of one text, exact copies and odd rows."""
    choose = random.Random(5)
    words = [f"Word{k}" for k in range(300)]
    texts = [" ".join(choose.choices(words, k=choose.randint(1, 60))) for _ in range(150)]
    base = choose.choices(words, k=200)
    for _ in range(250):
        edited = list(base)
        for _ in range(choose.randint(0, 3)):
            edited[choose.randrange(200)] = choose.choice(words)
        texts.append(" ".join(edited))
    return texts + [None, "", " \n", texts[0], texts[0].lower(), "three word text", "x " * 70_000]


@pytest.mark.parametrize("block", [fingerprint_dedup.BLOCK, 40])
def test_groups_match_comparing_all_pairs(documents_of, block):
    texts = made_up_texts()
    prints = [(k + 3, fingerprint_by_hand(text)) for k, text in enumerate(texts)]
    expected = components_by_hand(prints)
    rows = fingerprint_dedup.fingerprint_groups(
        documents_of([(k + 3, text) for k, text in enumerate(texts)]), block=block).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{x:016x}" for k, x in prints}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 200


def test_crowds_are_joined_with_fewer_links_than_members():
    base = np.uint64(0xF0F0F0F0F0F0F0F0)
    flips = np.random.default_rng(1).integers(0, 64, (500, 3)).astype(np.uint64)
    bits = base ^ (np.uint64(1) << flips[:, 0]) ^ (np.uint64(1) << flips[:, 1]) ^ (np.uint64(1) << flips[:, 2])
    a, b = fingerprint_dedup.joining_links(bits, 4)
    assert len(a) < len(bits)
    assert (np.bitwise_count(bits[a] ^ bits[b]) <= 4).all()
    expected = components_by_hand(list(enumerate(bits.tolist())))
    assert len(set(expected.values())) == len(bits) - len(a)


def test_rows_without_id_repeated_ids_and_empty_tables(documents_of):
    far = "entirely different words stand here"
    rows = documents_of([(None, "some words"), (1, "some words"), (2, far), (1, far)])
    found = fingerprint_dedup.fingerprint_groups(rows).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [(1, 1), (1, 1), (2, 1)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert fingerprint_dedup.fingerprint_groups(rows.where(F.lit(False))).count() == 0
