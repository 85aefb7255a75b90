"""The conversation trie against one built opening by opening."""

import random
from hashlib import sha256

import pytest

from kinship.llm import turns
from tests.llm.rows import prose


def plain_trie(talks):
    """Rows of every opening; ``talks`` maps conversation ids to lists of (role, text)."""
    openings = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            openings.setdefault(tuple(talk[:d]), []).append(c)
    rows = []
    for top, members in openings.items():
        below = [o for o in openings if o[: len(top)] == top]
        children = [o for o in below if len(o) == len(top) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[: len(o)] == o for p in openings)]
        saved = sum((len(openings[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(top))
        parent = min(openings[top[:-1]]) if top else None
        rows.append((min(members), len(top), parent, len(members), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("conversations,turns_held", [(4096, 1 << 17), (3, 1 << 17), (50, 7)])
def test_trie_matches_a_plain_one(spark, monkeypatch, conversations, turns_held):
    # Invented chat turns; few distinct ones, so that many openings are shared.
    monkeypatch.setattr(turns, "CONVERSATIONS", conversations)
    monkeypatch.setattr(turns, "TURNS", turns_held)
    pick = random.Random(5)
    said = [("user", "hi"), ("user", "héllo"), ("bot", "hi"), ("", ""), ("user", ""), ("bot", prose(1, 40))]
    talks = {c * 3 - 40: [pick.choice(said[: 2 + d]) for d in range(pick.choice([0, 1, 2, 3, 4, 9]))] for c in range(120)}
    rows = [(c, d, role or None, text or None, "x") for c, talk in talks.items() for d, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn long, role string, text string, key string").repartition(5)
    known = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = sorted(map(tuple, turns.prefix_trie(table, known).collect()), key=str)
    assert found == plain_trie(talks)


def test_turns_are_ordered_nulls_first_and_repeats_count(spark):
    # Invented chat turns.
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 5, "user", "b")]
    found = turns.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs, r.saved_bytes) for r in found) == [(0, 2, 3), (1, 2, 3), (2, 2, 2), (3, 2, 1)]


def test_no_conversations_give_no_rows(spark):
    assert turns.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
