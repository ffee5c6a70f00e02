"""The prefix trie against a plain dictionary of prefixes, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from carteira.llm.conversation_trie import NODE_COLUMNS, gather_turns, prefix_trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def expected_nodes(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    saved, leaves = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
    return sorted((min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), len(children[p]), leaves[p],
                   saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p in members)


def found_nodes(trie):
    assert trie.columns == NODE_COLUMNS
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 3), (3, 8), (4, 50)])
def test_every_prefix_is_a_node(spark, seed, partitions):
    chance = random.Random(seed)
    made_up = [(i, [("user", chance.choice("abé")) for _ in range(chance.randint(0, 5))]) for i in range(300)]
    # A third are copies of one conversation, and one is very long.
    made_up += [(1000 + i, [("user", "a"), ("assistant", "b")]) for i in range(150)] + [(2000, [("user", "a")] * 700)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found_nodes(prefix_trie(spark.createDataFrame(made_up, TURNS))) == expected_nodes(made_up)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_conversations(spark):
    odd = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [("u", "ser")]), (6, [("us", "er")]),
           (7, [("u", "ser"), ("u", "x" * 100_000)]), (7, [("u", "ser")])]
    assert found_nodes(prefix_trie(spark.createDataFrame(odd, TURNS))) == expected_nodes(odd)
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    with_null_id = spark.createDataFrame([(None, [("u", "a")]), (1, [("u", "b")])], TURNS)
    assert found_nodes(prefix_trie(with_null_id)) == expected_nodes([(1, [("u", "b")])])


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "y", 0), (1, None, "a", None, 0), (1, 10, None, "z", 0), (1, 2, "a", "y", 0), (None, 1, "a", "a", 0), (2, 1, "a", "a", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(table).collect()}
    assert got == {1: [("a", ""), ("a", "y"), ("b", "y"), ("", "z")], 2: [("a", "a")]}
