"""The tree of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from portrecon.llm.prefixes import gather_turns, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, range int, key string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: list[tuple]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns, *_ in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, depth == len(turns)))
    nodes = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = lambda n: [c for c in members if len(c) == len(n) + 1 and c[:len(n)] == n]
        ends = ",".join(str(i) for i, end in sorted(convs) if end)
        nodes.add((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs), len(children(node)),
                   sum(not children(n) for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                   sha256(ends.encode()).hexdigest()))
    return nodes


def _conversations() -> list[tuple]:
    """Invented turns: shared beginnings, many copies, one long conversation, none and null ones."""
    rng = random.Random(5)
    some = [[("user", "hi"), *(("user", rng.choice("abc") * 3) for _ in range(rng.randrange(5)))] for _ in range(60)]
    long = [("user", str(i % 3)) for i in range(70)]
    turns = [*some, *[[("user", "hi"), ("assistant", "hello")]] * 40, long, long[:40], long[:32], [*long[:35], ("user", "x")],
             long[:16], [], None, [(None, None)], [("", "")], [("user", "héé \U0001f600")], [("ab", "c")], [("a", "bc")], [("user", None), ("user", "z")]]
    rng.shuffle(turns)
    return [(7 * i - 20, t, i, "") for i, t in enumerate(turns)]


@pytest.mark.parametrize("range_turns", [1_000_000, 25])
def test_tree_matches_brute_force(spark, range_turns):
    conversations = _conversations()
    got = prefix_tree(spark.createDataFrame(conversations, SCHEMA), range_turns).select(*COLUMNS).collect()
    want = brute_force(conversations)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_tree_of_an_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "two"), (1, None, "a", None), (1, 0, None, "zero"), (1, 2, "a", "two"), (2, None, None, None)]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("a", ""), ("", "zero"), ("a", "two"), ("b", "two")], 2: [("", "")]}
