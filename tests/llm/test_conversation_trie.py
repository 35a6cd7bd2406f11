"""The prefix tree of conversations against a plain version, on made-up turns with nulls, ties and repeats."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfline.llm.conversation_trie import DoubleArrayTrie, prefix_nodes, turn_sequences


@pytest.fixture(scope="module")
def conversations():
    # Made-up chat turns: few different ones, so that conversations share openings.
    draw = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "how can I help you"), ("user", ""), (None, None), ("user", "x " * 3000)]
    rows = {i: [draw.choice(turns[:3 + i % 3]) for _ in range(draw.randint(1, 7))] for i in range(150)}
    rows |= {200 + i: [turns[0]] for i in range(80)}  # a large group of copies
    rows[300] = [turns[1]] * 200
    rows[301] = [turns[1]] * 199 + [turns[0]]
    return rows


def plain(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((i, len(turns)))
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        mine = members[path]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(mine) - 1) * (len(path[-1][1].split()) if path else 0)
        ends = ",".join(map(str, sorted(i for i, n in mine if n == len(path))))
        out.append((min(mine)[0], len(path), min(members[path[:-1]])[0] if path else None, len(mine), len(children[path]),
                    leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("limit", [20, 1 << 15])
def test_nodes_equal_a_plain_version(spark, conversations, limit):
    rows = [(i, None if k == 0 else k, *turn, "clash", "clash") for i, turns in conversations.items() for k, turn in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "", "")],
                                  "conv_id long, turn long, role string, text string, node string, shard string").repartition(5)
    assert sorted(map(tuple, prefix_nodes(turn_sequences(table), limit).collect()), key=repr) == plain(conversations)


def test_conversations_without_turns(spark):
    schema = "conv_id long, turns array<struct<digest: string, words: long>>"
    assert prefix_nodes(spark.createDataFrame([], schema)).count() == 0
    [root] = prefix_nodes(spark.createDataFrame([(10, []), (9, [])], schema)).collect()
    assert tuple(root) == (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())


def test_double_array_leads_each_sequence_to_its_own_node():
    draw = np.random.default_rng(4)
    some = sorted({tuple(draw.integers(0, 40, draw.integers(0, 6)).tolist()) for _ in range(2000)}, key=len, reverse=True)
    trie = DoubleArrayTrie(np.array([c for s in some for c in s]), np.array([len(s) for s in some]))
    node = {}
    for depth, at in enumerate(trie.walk()):
        for sequence, slot in zip(some, at.tolist()):
            assert node.setdefault(sequence[:depth], slot) == slot
    assert len(set(node.values())) == len(node) and len(trie.check) < 1.5 * len(node)
