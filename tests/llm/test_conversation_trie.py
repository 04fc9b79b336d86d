"""The trie of conversation prefixes against one built from lists."""

import random

import numpy as np
import pytest

from gradwell.llm.conversation_trie import SlotTable, build_trie


def trie_of(conversations):
    """{prefix: (smallest id, depth, parent's smallest id, members, children, leaves, saved)} in plain Python."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = {}
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        parent = min(members[node[:-1]]) if node else None
        out[node] = (min(ids), len(node), parent, len(ids), len(children), len(leaves), saved)
    return out


def test_slots_are_minimal_and_confirmed():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        x, y = (rng.integers(0, 1 << 63, n).astype(np.uint64) for _ in range(2))
        x[: n // 2] = 7  # keys may agree in one half
        table = SlotTable(x, y)
        assert sorted(table.slots(x, y)) == list(range(n))
        assert (table.slots(x, y + np.uint64(1)) == -1).all()


@pytest.mark.parametrize("piece", [512, 3])
def test_trie_equals_the_one_built_from_lists(spark, piece):
    rng = random.Random(8)
    # Made-up turns from a small set, so that many conversations share their starts.
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "é", "yes", "no."])) for _ in range(rng.randrange(9))] for i in range(1, 90)}
    conversations |= {200 + i: [("s", "same start")] * 8 for i in range(5)} | {300: [], 301: [("s", "same start")] * 20}
    rows = [(i, 10 * t, *turn, 0) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = [(i, None if t == 0 and i % 2 else t, None if text == "" else role, text or None, n) for i, t, role, text, n in rows]
    conversations = {i: [("" if text == "" else role, text) for role, text in turns] for i, turns in conversations.items()}
    rows.append((None, 0, "u", "no conversation", 0))
    rng.shuffle(rows)
    # A column named like one of the operator's own must not disturb it.
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size long")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 300, None]], "conv_id long")
    nodes, ends = build_trie(turns, ids, piece)
    found = sorted(tuple(r)[1:] for r in nodes.collect())
    assert found == sorted(trie_of(conversations).values(), key=lambda r: (r[0], r[1]))
    node_of = {r.conv_id: r.node for r in ends.collect()}
    assert set(node_of) == set(conversations)
    assert len(set(node_of.values())) == len({tuple(t) for t in conversations.values()})


def test_without_conversations_there_is_no_node(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = build_trie(turns, turns)
    assert nodes.count() == ends.count() == 0
    nodes, _ = build_trie(turns, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(r)[1:] for r in nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)]
