"""A trie of conversation prefixes, built as a burst trie.

Every distinct turn has an id, and a conversation is the string of its turns'
ids. Conversations under one trie head lie in one container. A container with
too many of them bursts: its head becomes a node, and the next turn's id
decides which new container each conversation moves to. Containers that are
small enough are spread over shards, sorted and swept into nodes.
Copies of a conversation travel as one row, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import join_small, map_batches, materialise

ID = 16
"""Bytes of a turn's id."""

CONTAINER = 2_000
"""Distinct conversations above which a container bursts: few enough for many shards, and for one task's memory."""

IDS_TOGETHER = 100_000
"""Conversation ids are listed in ranges of this width, so that copies of one conversation never meet in one task unlisted."""

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()

def turn_key(role: Column, text: Column) -> Column:
    """``id`` and ``chars`` (code points of the text) of a turn; null roles and texts count as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    exact = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.md5(exact).alias("id"), F.char_length(text).cast("long").alias("chars"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (see ``turn_key``) in the order of ``turn``.

    Turns without a number come first. Turns that share a number are ordered by
    role, then by a digest of the text, so repeated rows stand side by side. Digests, not texts, are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keyed = turns.select("conv_id", F.struct("turn", role.alias("role"), F.md5(text).alias("text"), turn_key(role, text).alias("key")).alias("t"))
    return keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.key").alias("turns"))


def distinct_conversations(convs: DataFrame) -> DataFrame:
    """One row per distinct conversation and range of ids.

    ``path`` is the joined ids of its turns, ``chars`` their lengths; ``n``,
    ``least`` and ``ids`` are the number of its copies in the range, their
    smallest id and the sorted list.
    """
    turns = F.coalesce("turns", F.expr("array()"))
    rows = convs.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, lambda t: t.id), "")).alias("path"),
        F.transform(turns, lambda t: t.chars).alias("chars"), F.expr(f"conv_id div {IDS_TOGETHER}").alias("range"),
    )
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return rows.groupBy("path", "range").agg(F.first("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))


def prefix(path: str, turns: Column | int) -> Column:
    """The first turns of a path."""
    turns = F.lit(turns) if isinstance(turns, int) else turns
    return F.substring(path, F.lit(1), (turns * ID).cast("int"))


def burst(runs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Conversations with the ``head`` of their container, and the heads that burst (``head``, ``chars``), by depth.

    A conversation that ends where its container burst stays there; ``ended``
    marks it. Each round looks only at containers that are still too large.
    """
    open_, settled, heads = runs, [], []
    while True:
        depth = len(heads)
        placed = open_.withColumn("head", prefix("path", depth))
        longer = F.octet_length("path") > depth * ID
        chars = F.coalesce(F.get(F.first("chars"), F.lit(depth - 1)), F.lit(0)).alias("chars_")
        sizes = placed.where(longer).groupBy("head").agg(F.count("*").alias("size"), chars)
        full = materialise(sizes.where(F.col("size") > CONTAINER).select("head", "chars_", F.lit(True).alias("full")), "full-containers")
        if full.isEmpty():
            settled.append(placed.withColumn("ended", F.lit(False)))
            return reduce(DataFrame.unionByName, settled), heads
        heads.append(full.select("head", F.col("chars_").alias("chars")))
        marked = materialise(join_small(placed, full.drop("chars_"), ["head"], "left"), "containers")
        moves = F.col("full").isNotNull() & longer
        settled.append(marked.where(~moves).withColumn("ended", F.col("full").isNotNull()).drop("full"))
        open_ = marked.where(moves).drop("full", "head")


class Container:
    """Nodes of one container's conversations, which arrive sorted by their paths."""

    def __init__(self, head: bytes, ended: bool):
        self.head, self.ended, self.depth = head, ended, len(head) // ID
        self.path, self.open = None, []
        self.parent, self.chars, self.n, self.least, self.level, self.ends = [], [], [], [], [], []

    def add(self, path: bytes, chars: list[int], n: int, least: int, ids: str) -> None:
        """Open the nodes that the conversation doesn't share with the one before it."""
        if path != self.path:
            shared = self.depth
            if self.path is not None:
                a, b = (np.frombuffer(p, f"V{ID}", min(len(path), len(self.path)) // ID) for p in (path, self.path))
                differ = np.flatnonzero(a != b)
                shared = int(differ[0]) if len(differ) else len(a)
                del self.open[shared - self.depth + 1 :]
            for level in range(self.depth if self.path is None else shared + 1, len(path) // ID + 1):
                self.parent.append(self.open[-1] if self.open else -1)
                self.open.append(len(self.n))
                self.chars.append(chars[level - 1] if level else 0)
                self.level.append(level)
                self.n.append(0)
                self.least.append(least)
                self.ends.append(None)
            self.path = path
        end = self.open[-1]
        self.n[end] += n
        self.least[end] = min(self.least[end], least)
        if self.ends[end] is None:
            self.ends[end] = hashlib.sha256(ids.encode())
        else:
            self.ends[end].update(f",{ids}".encode())

    def nodes(self) -> pa.RecordBatch:
        """All nodes, with sums over their subtrees; the container's top node also has its head."""
        n, least, parent = self.n, self.least, self.parent
        children, leaves, saved = ([0] * len(n) for _ in range(3))
        for i in reversed(range(len(n))):  # children stand after their parents
            leaves[i] = leaves[i] or 1
            saved[i] += (n[i] - 1) * self.chars[i]
            p = parent[i]
            if p >= 0:
                n[p] += n[i]
                least[p] = min(least[p], least[i])
                children[p] += 1
                leaves[p] += leaves[i]
                saved[p] += saved[i]
        above = [least[p] if p >= 0 else None for p in parent]
        ends = [NO_ENDS if e is None else e.hexdigest() for e in self.ends]
        heads = [self.head if p < 0 else None for p in parent]
        columns = [least, self.level, above, n, children, leaves, saved, ends, heads, [self.ended] * len(n)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SWEPT, strict=True)], schema=SWEPT)


SWEPT = pa.schema([*((c, pa.int64()) for c in NODE[:-1]), (NODE[-1], pa.string()), ("head", pa.binary()), ("ended", pa.bool_())])
SWEPT_DDL = ", ".join([*(f"{c} long" for c in NODE[:-1]), f"{NODE[-1]} string", "head binary", "ended boolean"])


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose conversations arrive together, sorted by path and range of ids."""
    current = None
    for b in batches:
        for head, ended, *conversation in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if current is None or current.head != head:
                if current:
                    yield current.nodes()
                current = Container(head, ended)
            current.add(*conversation)
    if current:
        yield current.nodes()


def above(tops: DataFrame, heads: DataFrame) -> DataFrame:
    """Nodes of the heads that burst, with sums over the containers and heads below them."""
    turns = (F.octet_length("head") / ID).cast("int")
    upwards = lambda last: F.explode(F.transform(F.sequence(F.lit(0), last), lambda d: prefix("head", d))).alias("over")
    whole = ~F.col("ended")
    # A conversation that ended at a head counts there; a container counts at all heads above its own.
    below = tops.where(F.col("ended") | (turns > 0)).select("*", turns.alias("turns"), upwards(F.when(whole, turns - 1).otherwise(turns)))
    child = whole & (F.col("turns") == F.octet_length("over") / ID + 1)
    sums = below.groupBy("over").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.sum(F.when(whole, F.col("n_leaves")).otherwise(0)).alias("n_leaves"), F.sum(F.when(whole, F.col("saved_tokens")).otherwise(0)).alias("saved"),
        F.max(F.when(F.col("ended") & (F.col("over") == F.col("head")), F.col("ends_sha256"))).alias("ends"),
    )
    own = materialise(sums.withColumnRenamed("over", "head").join(heads, "head").withColumn("own", (F.col("n_convs") - 1) * F.col("chars")), "trie-heads")
    inner = own.select("own", turns.alias("turns"), upwards(turns)).groupBy(F.col("over").alias("head")).agg(
        F.sum("own").alias("saved_heads"), F.count_if(F.col("turns") == F.octet_length("over") / ID + 1).alias("head_children")
    )
    return materialise(own.join(inner, "head").select(
        "head", "conv_id", turns.cast("long").alias("depth"), "n_convs", (F.col("n_children") + F.col("head_children")).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("saved_heads")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    ), "trie-heads")


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns (a node), over all conversations.

    ``convs`` has ``conv_id`` (long) and ``turns`` as from ``ordered_turns``; null
    turns are none, and rows without an id are left out. Each row is a member
    of the nodes that it starts with, the root among them.

    Columns: ``conv_id``, the smallest member, ``depth``, ``parent_conv_id`` (the
    parent's ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves`` of the subtree,
    ``saved_tokens``, the code points that the subtree's nodes hold once instead of
    once a member, and ``ends_sha256``, a digest of the sorted ids of conversations
    that end at the node. An empty table has no nodes.
    """
    placed, heads = burst(materialise(distinct_conversations(convs), "conversations"))
    shards = placed.select("head", "ended", "path", "chars", "n", "least", "ids", "range").repartition("head")
    swept = map_batches(shards.sortWithinPartitions("head", "path", "range").drop("range"), sweep, SWEPT_DDL)
    if not heads:
        return swept.select(NODE)
    swept = materialise(swept, "trie-nodes")
    upper = above(swept.where("head is not null"), reduce(DataFrame.union, heads))
    parents = upper.select(F.col("head").alias("over"), F.col("conv_id").alias("parent"))
    nodes = upper.select(*(F.lit(None).cast("long").alias(c) if c == "parent_conv_id" else c for c in NODE), "head")
    nodes = nodes.union(swept.where(~F.col("ended")).select(*NODE, "head"))
    turns = F.octet_length("head") / ID
    nodes = join_small(nodes.withColumn("over", F.when(turns > 0, prefix("head", turns - 1))), parents, ["over"], "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")).select(NODE)
