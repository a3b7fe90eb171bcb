"""The trie of shared prefixes and its subtree totals, against plain recursion."""

from __future__ import annotations

import collections
import hashlib
import random

from shipshape.llm import prefix_trie


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)) for node, own in members.items()}
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node],
                   leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
                  for node, own in members.items())


def _got(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


def test_nodes_match_plain_recursion(spark):
    draw = random.Random(4)
    rows, want = [], {}
    for conv_id in range(-3, 60):
        turns = [(draw.choice([None, "user"]), draw.choice(["a", "ü😀", None, "bb"])) for _ in range(draw.randrange(7))]
        # Turns need not count from 0, and a null turn comes first.
        rows += [(conv_id, None if i == 0 else 3 * i, role, text, 1, "x") for i, (role, text) in enumerate(turns)]
        want[conv_id] = [(role or "", text or "") for role, text in turns]
    rows += [(70, 1, "user", "twice", 1, "x")] * 2 + [(71, 2, "b", "tie", 1, "x"), (71, 2, "a", "tie", 1, "x"), (None, 1, "a", "b", 1, "x")]
    want |= {70: [("user", "twice")] * 2, 71: [("a", "tie"), ("b", "tie")]}
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int, id string")
    members = spark.createDataFrame([(c,) for c in want], "conv_id long")
    assert _got(prefix_trie.prefix_trie(turns, members)) == _expected(want)
    empty = turns.limit(0)
    assert prefix_trie.prefix_trie(empty).count() == 0
    assert _got(prefix_trie.prefix_trie(empty, members.where("conv_id = 70"))) == _expected({70: []})


def test_long_chains_contract(spark):
    """Two chains below a fork, longer than rounds that only rake could take down in time."""
    size = 120
    nodes = [(0, None, 1)] + [(i, i - 1, i) for i in range(1, size)] + [(1000 + i, 1000 + i - 1 if i else 5, 1) for i in range(size)]
    frame = spark.createDataFrame(nodes, "id long, parent long, weight long")
    got = {r.id: r.weight for r in prefix_trie.subtree_totals(frame, ["weight"]).collect()}
    want = {1000 + i: size - i for i in range(size)}
    total = 0
    for i in reversed(range(size)):
        total += (i or 1) + (size if i == 5 else 0)
        want[i] = total
    assert got == want
