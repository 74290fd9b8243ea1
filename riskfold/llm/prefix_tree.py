"""The prefix tree of conversations: which openings they share, and what sharing saves.

Every distinct sequence of first turns is a node, named by a 128-bit digest.
Members are counted by grouping.  Sums over subtrees come from flat NumPy
arrays: the nodes are cut into shards of whole subtrees, each shard gives its
digests slots by a minimal perfect hash that is checked against the digests,
scatters the counts into arrays by slot, and adds them up along the array of
parent slots, deepest nodes first.  The few nodes above all shards are a last
table of the same kind.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace
from riskfold.llm.wordbytes import mix

#: A shard is filled up to about this many nodes.
SHARD_NODES = 1 << 14

#: Ids of one node are hashed in pieces of this many.
PIECE = 1 << 16

_PATH = "conv long, depth long, a long, b long, pa long, pb long, chars long, after long"
_TABLE = ("a long, b long, pa long, pb long, depth long, chars long, conv_id long, n_convs long, size long, "
          "parent_conv_id long, n_children long, n_leaves long, saved_tokens long")


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: ``n`` keys get the slots 0 to n - 1.

    On each level the keys not placed yet are hashed into an array of their
    number; those alone in their place keep it, the others go on.  A key's slot
    is the count of taken places before its own.  ``find`` compares the stored
    key and gives -1 for keys that aren't in the table.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty((2, len(a)), np.uint64)
        left, filled = np.arange(len(a)), 0
        while len(left):
            place = self._place(a[left], b[left], len(self.levels), len(left))
            alone = np.bincount(place, minlength=len(left)) == 1
            slots = np.where(alone, filled + np.cumsum(alone) - 1, -1)
            placed = alone[place]
            self.keys[:, slots[place[placed]]] = a[left[placed]], b[left[placed]]
            self.levels.append(slots)
            left, filled = left[~placed], filled + int(alone.sum())

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a ^ mix(b + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out, left = np.full(len(a), -1), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(a[left], b[left], level, len(slots))]
            out[left], left = slot, left[slot < 0]
        hit = np.flatnonzero(out >= 0)
        wrong = (self.keys[0, out[hit]] != a[hit]) | (self.keys[1, out[hit]] != b[hit])
        out[hit[wrong]] = -1
        return out


def add_up(table: pa.Table) -> pa.Table:
    """Fill in children, leaves, savings and the parent's id of every node of one table.

    Nodes whose parent is elsewhere get a null ``parent_conv_id``.  The columns
    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in with what subtrees
    outside the table add to their parents.
    """
    column = lambda name: table.column(name).to_numpy()
    key = lambda name: column(name).view(np.uint64)
    slots = SlotTable(key("a"), key("b"))
    at = slots.find(key("a"), key("b"))
    scatter = lambda values: values[np.argsort(at)]
    parent = scatter(slots.find(key("pa"), key("pb")))
    depth, conv = scatter(column("depth")), scatter(column("conv_id"))
    parent[depth == 0] = -1
    children, leaves, saved = (scatter(column(c)).copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    inner = parent >= 0
    children += np.bincount(parent[inner], minlength=len(parent))
    leaves += children == 0
    saved += scatter((column("n_convs") - 1) * column("chars"))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[inner[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    done = {"n_children": children[at], "n_leaves": leaves[at], "saved_tokens": saved[at],
            "parent_conv_id": pa.array(conv[parent][at], mask=~inner[at])}
    return pa.table({name: done.get(name, table.column(name)) for name in (part.split()[0] for part in _TABLE.split(", "))})


def _paths(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """A row for each turn: its conversation, depth, node and parent digests, text length and the turns that follow."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    # Turns are cut down to digests before they are dealt out.
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.length(text).cast("long").alias("chars"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"))
    whole = Window.partitionBy("conv")
    place = F.row_number().over(whole.orderBy(F.col("turn").asc_nulls_first(), "said")).cast("long")
    rows = rows.select("conv", "said", "chars", place.alias("depth"), F.count(F.lit(1)).over(whole).alias("n"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = bytes(16)
        for batch in batches:
            parents, nodes = [], []
            for said, depth in zip(batch.column("said").to_pylist(), batch.column("depth").to_pylist(), strict=True):
                parents.append(node if depth > 1 else bytes(16))
                node = hashlib.blake2b(parents[-1] + said, digest_size=16).digest()
                nodes.append(node)
            halves = [np.frombuffer(b"".join(x), np.int64).reshape(-1, 2) for x in (nodes, parents)]
            depth = batch.column("depth").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), pa.array(depth), *(pa.array(h[:, i]) for h in halves for i in (0, 1)), batch.column("chars"),
                 pa.array(batch.column("n").to_numpy() - depth)], [part.split()[0] for part in _PATH.split(", ")])

    return rows.repartition("conv").sortWithinPartitions("conv", "depth").mapInArrow(chain, _PATH)


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b, conv = (batch.column(c).to_numpy() for c in ("a", "b", "conv"))
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            cuts = np.union1d(cuts, np.arange(0, len(a), PIECE)).astype(np.int64)
            ids = [",".join(map(str, part.tolist())) for part in np.split(conv, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(conv[cuts]), pa.array(ids)], ["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, out = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["a", "b", "ends_sha256"])
                out = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])

    # Ranges of ids spread a node's conversations over many tasks; only the joined pieces meet in one.
    joined = (paths.where("after = 0").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
              .mapInArrow(pieces, "a long, b long, first long, ids string"))
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, silent: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations, the empty one (depth 0) included.

    ``conv_id`` is the smallest conversation that starts with the sequence,
    ``parent_conv_id`` that of the sequence without its last turn, ``n_convs``
    counts the conversations, ``n_children`` the sequences one turn longer and
    ``n_leaves`` the childless ones below (or the node itself).  ``saved_tokens``
    adds up, over the node and all below, the characters of the last turn that
    needn't be stored again for the second and later conversations.
    ``ends_sha256`` is the digest of the conversations that end here.

    Turns go by ``turn_col``, null first; equal ones by a digest of role and
    text.  Null roles and texts count as empty, rows without a conversation are
    left out.  ``silent`` lists further conversations (``conv_col``) that have no
    turns.  Without any conversation there are no nodes.
    """
    space = Workspace(turns.sparkSession, "prefix_tree")
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "pa", "pb", "chars")]
    paths = _paths(turns, conv_col, turn_col, role_col, text_col)
    paths = space.store(paths, "paths")
    roots = paths.where("depth = 1").select("conv", *zero, (F.col("after") + 1).alias("after"))
    if silent is not None:
        quiet = silent.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")).distinct()
        quiet = quiet.join(roots.select("conv"), "conv", "left_anti")
        roots = roots.unionByName(quiet.select("conv", *zero, F.lit(0).cast("long").alias("after")))
    roots = space.store(roots, "roots")
    everything = paths.unionByName(roots)
    nodes = space.store(everything.groupBy("a", "b", "pa", "pb", "depth", "chars").agg(
        F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("after") + 1).alias("size")), "nodes")
    total, deepest, n_nodes = nodes.agg(F.max("size"), F.max("depth"), F.count(F.lit(1))).first()
    # ``size`` is at least the number of nodes below. Nodes above the limit are few on each level,
    # at most total / limit, so with this limit neither they nor a subtree below them can be many.
    limit = math.isqrt((total or 0) * ((deepest or 0) + 1))
    above = (F.col("size") > limit) | (F.col("depth") == 0)
    crown = nodes.where(above)
    below = paths.join(crown.select("a", "b", F.lit(True).alias("above")), ["a", "b"], "left").where("above IS NULL")
    tops = below.groupBy("conv").agg(F.min_by(F.struct("a", "b"), "depth").alias("top"))
    shards = max(1, n_nodes // max(shard_nodes, 1))
    nothing = [F.lit(None).cast("long").alias("parent_conv_id"), *(F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))]
    low = nodes.where(~above).join(tops, F.col("conv_id") == F.col("conv")).select(
        *nodes.columns, *nothing, F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard"))
    low = space.store(low.groupBy("shard").applyInArrow(add_up, _TABLE), "subtrees")

    cut = low.where("parent_conv_id IS NULL")
    handed_up = cut.groupBy("pa", "pb").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                            F.sum("saved_tokens").alias("saved_tokens"))
    top = crown.join(handed_up.withColumnsRenamed({"pa": "a", "pb": "b"}), ["a", "b"], "left").select(
        *nodes.columns, nothing[0], *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    top = space.store(top.groupBy().applyInArrow(add_up, _TABLE), "crown")
    parents = top.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("crown_conv"))
    low = low.join(parents, ["pa", "pb"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "crown_conv")).drop("crown_conv")
    ends = _ends(everything.select("a", "b", "conv", "after"))
    return low.unionByName(top).join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
