"""The trie of conversations against a plain one built turn by turn. All turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from starmart.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, first int, chars string"


def plain(conversations):
    """All columns of a node by its smallest member and depth; a turn is a pair of role and text."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {(ids[0], len(node)): (
        members[node[:-1]][0] if node else None, len(ids), len(children[node]), *below(node),
        sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, ids in members.items()}


def found(spark, conversations, rows=None):
    rows = rows or [(c, i, *turn, 0, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    result = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len({(r.conv_id, r.depth) for r in result}) == len(result)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in result}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_version(spark, seed):
    rng = random.Random(seed)
    conversations = {}
    for conv_id in range(0, 1200, 7):
        start = list(rng.choice(list(conversations.values()) or [()]))[: rng.randint(0, 14)]
        own = [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é𝒳", ""])) for _ in range(rng.choice([0, 0, 1, 3, 9]))]
        conversations[conv_id] = tuple(start + own)
    assert found(spark, conversations) == plain(conversations)


def test_many_equal_conversations_over_a_wide_range(spark):
    conversations = {i * 1000: (("user", "hi"), ("assistant", "x" * 50_000)) for i in range(100)} | {5: ()}
    assert found(spark, conversations) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0, "x"), (1, 0, "user", "a", 0, "x"), (1, 0, "user", "a", 0, "x"), (None, 0, "user", "a", 0, "x")]
    assert found(spark, {1: ()}, rows) == plain({1: (("", ""), ("user", "a"), ("user", "a"))})
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
