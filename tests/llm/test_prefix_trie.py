"""The prefix trie against counting every prefix in plain Python. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sublake.llm import prefix_trie, queries

TURNS = "conv_id long, turn int, role string, text string, depth string"


def counted(convs: dict[int, tuple[tuple[str, str], ...]]) -> list[tuple]:
    """All nodes, from the members of every prefix."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[k] for k in children[node])
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(convs):
    return [(c, i if i else None, role or None, text or None, "") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def convs():
    """A very common opening, copies by the dozen, prefixes of each other, empty turns and one long conversation."""
    rng = random.Random(8)
    opening = (("system", "be kind 🙂"), ("user", ""))
    made = {}
    for c in range(160):
        tail = tuple((rng.choice(["user", "bot", ""]), rng.choice(["yes", "no", "", "ab", "b"])) for _ in range(rng.randrange(1, 5)))
        made[c * 7 - 200] = opening + tail if c % 3 else tail
    made |= {c: opening for c in range(5000, 5040)}
    made |= {c: opening + tuple(("user", str(i)) for i in range(300)) for c in (250_001, 7001)}
    # The same joined characters in other places are another turn.
    return made | {9001: (("ab", "c"),), 9002: (("a", "bc"),), 9003: (("", "1:abc"),)}


@pytest.mark.parametrize("container", [2, 25, 10_000])
def test_nodes_equal_counting_prefixes(spark, convs, monkeypatch, container):
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 10)
    short = {c: turns[:6] for c, turns in convs.items()} if container == 2 else convs
    turns = spark.createDataFrame(rows_of(short), TURNS).repartition(5)
    got = prefix_trie.prefix_trie(prefix_trie.ordered_turns(turns)).collect()
    assert sorted(map(tuple, got), key=str) == counted(short)


def test_conversations_without_turns_belong_to_the_root(spark):
    convs = spark.createDataFrame([(3, None), (1, []), (None, [])], "conv_id long, turns array<struct<id:string,chars:bigint>>")
    ends = hashlib.sha256(b"1,3").hexdigest()
    assert [tuple(r) for r in prefix_trie.prefix_trie(convs).collect()] == [(1, 0, None, 2, 0, 1, 0, ends)]
    assert prefix_trie.prefix_trie(convs.limit(0)).count() == 0


def test_stored_conversations(spark, small):
    found = defaultdict(list)
    for r in spark.read.parquet(f"{small}/conversations.parquet").collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    want = counted({c: tuple(t[2:] for t in sorted(turns)) for c, turns in found.items()})
    assert sorted(map(tuple, queries.shared_conversation_prefixes(spark, small).collect()), key=str) == want
