import hashlib

import pytest
from pyspark.sql import functions as F

from regforge.llm import queries

SCHEMA = "conv_id long, turn long, role string, text string, depth string, owner int"


def trie_by_hand(conversations):
    """All nodes of {conv_id: [(role, text), ...]}, each computed from its members."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [node for node in members if node[:len(prefix)] == prefix]
        childless = [node for node in below if not any(n[:-1] == node and n for n in members)]
        ends = sorted(conv for conv in convs if len(conversations[conv]) == len(prefix))
        rows.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(node) == len(prefix) + 1 for node in below), len(childless),
            sum((len(members[node]) - 1) * len(node[-1][1].encode()) for node in below if node),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


#: Made-up turns: equal, nested, branching, odd and empty conversations.
CONVERSATIONS = {
    5: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    3: [("user", "hi"), ("assistant", "hello")],
    10: [("user", "hi"), ("assistant", "hello")],
    7: [("user", "hi"), ("assistant", "Grüße")],
    12: [("user", "hi"), ("assistant", "Grüße"), ("user", "")],
    4: [("assistant", "hi")],
    9: [("", ""), ("", "")],
    8: [("user", "long " * 5000)] * 40,
    -2: [("user", "hi")],
    1: [], 2: [],
    **{k: [("user", "hi"), ("assistant", "one"), ("user", str(k % 3))] for k in range(20, 60)},
}


def turns_of(conversations):
    return [(conv, k or None, role or None, text or None, "clash", 1)
            for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def result(spark, conversations):
    rows = spark.createDataFrame(turns_of(conversations)[::-1] or [], SCHEMA)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = queries.shared_beginnings(rows, ids).collect()
    assert len(found) == len({tuple(row) for row in found})
    return {tuple(row) for row in found}


@pytest.mark.parametrize("kept", [
    CONVERSATIONS.keys(), [1, 2], [4], [9, 1], [8, 5, 3],
])
def test_nodes_match_collecting_each_prefix(spark, kept):
    conversations = {conv: CONVERSATIONS[conv] for conv in kept}
    assert result(spark, conversations) == trie_by_hand(conversations)


def test_empty_table_has_no_nodes(spark):
    assert result(spark, {}) == set()


def test_rows_without_conversation_are_left_out(spark):
    rows = spark.createDataFrame([(None, 0, "user", "hi", "", 1), (1, 0, "user", "hi", "", 1)], SCHEMA)
    found = queries.shared_beginnings(rows, rows.select("conv_id"))
    assert found.agg(F.max("n_convs"), F.count("*")).first()[:] == (1, 2)
