import os
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from regforge.llm import token_alignment

#: Made-up texts with runs of spaces, special-token strings, control and non-Latin characters.
TEXTS = [
    None, "", " ", "two  spaces \n and a line ", "<|endoftext|> <s> <0x41>", "nul \x00 byte",
    "ﬁ é 日本語 한국어 😀😀 z", "▁ stands for a space", "plain words and plain words", "plain words and plain words",
    "long text of words " * 700, "x" * 5000, "_a b_ 3c",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    ends = list(accumulate(map(len, tokens)))
    return list(zip([0, *ends[:-1]], ends))


def align_by_hand(text, pair):
    """Groups and overlapping ids of one text, encoded whole."""
    a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pair.b.encode(text) if text else []
    parts = [[pair.a_bytes[k] for k in a], [pair.b_bytes[k] for k in b]]
    if not text or any(b"".join(part) != b" " + text.encode() for part in parts):
        return "", Counter()
    a_spans, b_spans = map(spans, parts)
    ends = {end for _, end in a_spans} & {end for _, end in b_spans}
    groups, links, left, right, j = [], Counter(), [], [], 0
    for i, (start, end) in enumerate(a_spans):
        left.append(str(a[i]))
        while j < len(b) and b_spans[j][0] < end:
            right.append(str(b[j]))
            j += 1
        for k in range(j - 1, -1, -1):
            if b_spans[k][1] <= start:
                break
            links[a[i], b[k]] += 1
        if end in ends:
            groups.append(f"{','.join(left)}|{','.join(right)}")
            left, right = [], []
    return ";".join(groups), links


@pytest.mark.parametrize("broadcast_pairs", [token_alignment.BROADCAST_PAIRS, 3])
def test_alignment_matches_walking_each_text_alone(documents_of, files, broadcast_pairs):
    pair = token_alignment.TokenizerPair(*files)
    expected = [align_by_hand(text, pair) for text in TEXTS]
    held = Counter(link for _, links in expected for link in links)
    highest = {}
    for (a, _), count in held.items():
        highest[a] = max(count, highest.get(a, 0))

    aligned = token_alignment.align_documents(documents_of(list(enumerate(TEXTS))), *files)
    rows = {r.doc_id: r for r in token_alignment.weigh_links(aligned, broadcast_pairs).collect()}
    assert len(rows) == len(TEXTS)
    for k, (groups, links) in enumerate(expected):
        row = rows[k]
        assert row.groups == groups
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_links == sum(links.values())
        assert row.count_sum == sum(times * held[link] for link, times in links.items())
        assert row.n_best == sum(times for link, times in links.items() if held[link] == highest[link[0]])


def test_repeated_ids_and_empty_tables(documents_of, files):
    repeated = documents_of([(None, "some words"), (None, "some words"), (1, "some words"), (1, None)])
    rows = token_alignment.weigh_links(token_alignment.align_documents(repeated, *files))
    assert sorted(r.n_a for r in rows.collect()) == [0, 2, 2, 2]
    nothing = token_alignment.align_documents(repeated.where(F.lit(False)), *files)
    assert token_alignment.weigh_links(nothing).count() == 0
