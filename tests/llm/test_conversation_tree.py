"""The tree of shared beginnings against a plain recursive one.  All turns here are made up for the tests."""

import hashlib
import random

import pytest

from eventide.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """All nodes by walking every beginning of every conversation ({id: [(role, text)]})."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def below(p):
        leaves, saved = int(not children[p]), (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        for more in map(below, children[p]):
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p),
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
                   for p, m in members.items()), key=str)


def found(tree):
    return sorted((tuple(r) for r in tree.select(COLUMNS).collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_a_recursive_one(spark, seed):
    rng = random.Random(seed)
    said = [("user", "é"), ("user", "hello"), ("assistant", "hello"), ("", ""), ("assistant", "x" * 70_000)]
    conversations = {}
    for c in rng.sample(range(-5, 900), 60):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        conversations[c] = start[: rng.randint(0, 12)] + [rng.choice(said) for _ in range(rng.choice([0, 0, 1, 3, 9]))]
    rows = [(c, i or None, role or None, text or None, "other") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", ""))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert found(prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)) == plain_tree(conversations)


def test_long_and_popular_conversations(spark, monkeypatch):
    monkeypatch.setattr("eventide.llm.conversation_tree.CHUNK", 8)
    monkeypatch.setattr("eventide.llm.conversation_tree.IDS", 7)
    turns = [("user", f"turn {i % 5}") for i in range(150)]
    conversations = {c: turns[:99] if c % 3 else turns for c in range(40)}
    rows = [(c, i, role, text, "") for c, t in conversations.items() for i, (role, text) in enumerate(t)]
    assert found(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain_tree(conversations)


def test_nothing_gives_no_tree(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none, none).count() == 0
    alone = prefix_tree(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in alone] == [(4, 0, 1, 1, 0)]
