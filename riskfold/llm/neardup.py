"""Near-duplicate detection by a chosen-path similarity join.

Every distinct shingle set gets a MinHash sketch.  A tree sends a document down
paths: each node chooses one or two sketch positions, and the document moves on
to the child named by its value there.  Similar sets keep meeting, others part
quickly.  Nodes that are small enough are compared exhaustively on the full
sets; larger ones branch again.  Independent trees are repeated until a pair at
the threshold is missed only with negligible probability.  Sets that met in a
large node and are still in different groups afterwards are joined exactly, on
the rarest shingles of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace, free_names
from riskfold.llm.wordbytes import mix, shingle_set

#: Links need 100 * |A & B| >= PERCENT * |A | B|.
PERCENT = 75

#: Positions of a sketch.
SKETCH = 64

#: Independent trees.  At a similarity of 0.75 one tree brings a pair together at
#: its second level with probability 0.69, so 12 trees miss it about once in a million.
TREES = 12

#: Every path chooses this many positions before its node may be compared.
FIRST_LEVELS = 2

#: A node is small when its documents have at most this many shingles in all (8 bytes each).
SMALL = 400_000

#: Sets that share a node at this level are alike in nearly all positions; large nodes are then dealt out.
LAST_LEVEL = 12

#: Counters by shingle hash that tell common shingles from rare ones.
COUNTERS = 1 << 18

_SALTS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SKETCH`` hash functions, shortened to 32 bits."""
    out = np.full(SKETCH, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[start : start + (1 << 14)]
        for i, salt in enumerate(_SALTS):
            out[i] = min(out[i], ((part ^ salt) * np.uint64(0xD6E8FEB86659FD93)).min())
    return (mix(out) >> np.uint64(32)).astype(np.uint32)


def branch(nodes: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children that each row moves on to: row numbers and child nodes.

    The node alone decides which positions are chosen: one, and a second one in
    a third of the nodes, so that a pair at the threshold is expected to meet in
    one child.
    """
    rows, chosen = np.arange(len(nodes)), mix(nodes + np.uint64(0x632BE59BD9B4E019))
    first = (chosen % np.uint64(SKETCH)).astype(np.int64)
    second = (first + 1 + ((chosen >> np.uint64(20)) % np.uint64(SKETCH - 1)).astype(np.int64)) % SKETCH
    twice = np.flatnonzero((chosen >> np.uint64(40)) % np.uint64(3) == 0)
    rows, at = np.r_[rows, twice], np.r_[first, second[twice]]
    values = sketches[rows, at].astype(np.uint64) | (at.astype(np.uint64) << np.uint64(32))
    return rows, mix(nodes[rows] * np.uint64(0x2545F4914F6CDD1D) ^ mix(values))


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the smallest position that it reaches over links between the sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, inverse, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = owner[np.argsort(inverse, kind="stable")]  # who has each shingle, shingle by shingle
    ends = np.cumsum(times)
    starts, own = ends - times, np.split(inverse, np.cumsum(sizes)[:-1])
    label = np.full(len(sets), -1)
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root], queue = root, [root]
        while queue:
            i = queue.pop()
            shared = own[i][times[own[i]] > 1]
            lengths = times[shared]
            positions = np.repeat(starts[shared] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
            common = np.bincount(owners[positions], minlength=len(sets))
            near = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (label < 0))
            label[near] = root
            queue += near.tolist()
    return label


def sketched(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, a 128-bit identity of its set (``a``, ``b``) and the ``sketch``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            sums = [[int(mix(s ^ salt).sum(dtype=np.uint64)) for s in sets] for salt in _SALTS[:2]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums),
                 pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["id", "n_shingles", "a", "b", "sketch"])

    return rows.mapInArrow(run, "id long, n_shingles long, a long, b long, sketch binary")


def _descend(rows: DataFrame, levels: int, trees: int = 0) -> DataFrame:
    """Move rows of (id, n_shingles, sketch[, node]) ``levels`` levels down; ``trees``: start at the roots of so many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            if trees:
                at = np.repeat(np.arange(len(batch)), trees)
                nodes = mix(np.tile(np.arange(1, trees + 1, dtype=np.uint64), len(batch)))
            else:
                at, nodes = np.arange(len(batch)), batch.column("node").to_numpy().view(np.uint64)
            for _ in range(levels):
                moved, nodes = branch(nodes, sketches[at])
                at = at[moved]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), batch.column("n_shingles").take(pa.array(at)), pa.array(nodes.view(np.int64))],
                ["id", "n_shingles", "node"])

    return rows.mapInArrow(run, "id long, n_shingles long, node long")


def small_nodes(sets: DataFrame, space: Workspace) -> tuple[DataFrame, DataFrame | None]:
    """Rows ``(node, id)`` of all small nodes that hold two sets or more, nodes with equal members once.

    The second table has the rows of the nodes that were large at first, if any:
    deeper down, linked sets can part, so their links are not all found yet.
    """
    members, found, first_large = _descend(sets, FIRST_LEVELS, TREES), [], None
    for level in range(FIRST_LEVELS, LAST_LEVEL + 1):
        members = space.store(members, f"level{level}")
        nodes = (members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("all")).where("n > 1")
                 .withColumn("small", F.col("all") <= SMALL))
        shared = space.store(members.join(nodes, "node"), f"shared{level}")
        found.append(shared.where("small").select("node", "id"))
        large = shared.where("NOT small")
        if large.isEmpty():
            break
        if level == FIRST_LEVELS:
            first_large = large.select("node", "id")
        if level == LAST_LEVEL:
            found.append(_dealt_out(large))
        else:
            members = _descend(large.select("node", "id").join(sets, "id"), 1)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return _distinct_nodes(out), first_large


def _distinct_nodes(out: DataFrame) -> DataFrame:
    """Different nodes often bring the same few documents together; those are compared once."""
    same = (out.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(20)")).alias("h1"),
                                    F.sum(F.hash("id").cast("long")).alias("h2"))
            .groupBy("n", "h1", "h2").agg(F.min("node").alias("node")).select("node"))
    return out.join(same, "node").distinct()


def _dealt_out(large: DataFrame) -> DataFrame:
    """Cut nodes of very many almost equal sets into small ones that share a member, the node's first.

    The sets of a part are compared with each other and with the shared one,
    which ties the parts together; each tree deals its nodes out differently.
    This groups families of near copies at little cost; links that it misses are
    left to ``remaining_links``.
    """
    parts = F.ceil(2 * F.col("all") / SMALL)
    part = F.xxhash64("node", F.pmod(F.xxhash64("node", "id"), parts))
    first = large.groupBy("node").agg(F.min("id").alias("id"), F.first("all").alias("all"))
    everywhere = first.select("node", "id", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("p"))
    return large.select(part.alias("node"), "id").unionByName(everywhere.select(F.xxhash64("node", "p").alias("node"), "id"))


def confirmed_links(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str, percent: int = PERCENT) -> DataFrame:
    """Compare the members of each node on their full sets; rows ``(u, v)`` tie every linked set to the first of its group."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        first = ids[linked_groups([shingle_set(text.as_py()) for text in table.column("text")], percent)]
        linked = first != ids
        return pa.table({"u": first[linked], "v": ids[linked]})

    # Members grow with the corpus, so they are never broadcast, however few they are today.
    return nodes.hint("merge").join(texts, "id").groupBy("node").applyInArrow(compare, "u long, v long")


def prefixes(shingles: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, one of which every linked set has among its own, and how many of them count as short.

    Of two linked sets, the smaller one has a common shingle among its short
    prefix and the larger one has it in its whole prefix.  This holds for any
    order of shingles that all sets share, so ``counts`` may be rough.
    """
    n = len(shingles)
    order = np.lexsort((shingles, counts[_counter(shingles)]))
    whole, short = n + (-percent * n) // 100 + 1, n + (-2 * percent * n) // (100 + percent) + 1
    return shingles[order[:whole]], short


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def remaining_links(docs: DataFrame, large: DataFrame, found: DataFrame, space: Workspace, id_col: str, text_col: str,
                    percent: int = PERCENT) -> DataFrame | None:
    """All links between sets of large nodes ``(node, id)`` that are in different components of ``found``; None if there are no such sets."""
    labelled = large.join(found, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
    several = labelled.groupBy("node").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("node")
    members = space.store(labelled.join(several, "node").select("id", "component").distinct(), "unsettled")
    if members.isEmpty():
        return None
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = space.store(texts.join(members, "id"), "unsettled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(total, _counter(shingle_set(text.as_py())), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    counted = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["at"]] = counted["n"]
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # COUNTERS numbers, whatever the corpus

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                shingles = shingle_set(text.as_py())
                rarest, short = prefixes(shingles, shared.value, percent)
                n, row = len(rarest), [batch.column(c)[i].as_py() for c in ("id", "component")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rarest.view(np.int64)), *(pa.array(np.full(n, x, np.int64)) for x in (*row, len(shingles))), pa.array(np.arange(n) < short)],
                    ["key", "id", "component", "size", "short"])

    rows = space.store(texts.mapInArrow(keys, "key long, id long, component long, size long, short boolean"), "rarest")
    return confirmed_links(texts, space.store(_distinct_nodes(_all_across(rows)), "across"), "id", "text", percent)


def _all_across(rows: DataFrame) -> DataFrame:
    """Small nodes ``(node, id)`` in which any two sets with a common key meet, if one has it as short and their components differ.

    In a large group, either the sets with a short key or those outside the
    largest component, whichever are fewer, meet all others: both sides are cut
    into parts, and every part of one is put together with every part of the other.
    """
    by_component = rows.groupBy("key", "component").agg(F.sum("size").alias("size"), F.sum(F.when(F.col("short"), F.col("size")).otherwise(0)).alias("short"))
    groups = (by_component.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("all"), F.sum("short").alias("short_size"),
                                              F.max("size").alias("most"), F.max_by("component", F.struct("size", "component")).alias("largest"))
              .where("n > 1 AND short_size > 0").withColumn("by_key", F.expr("short_size <= all - most"))
              .withColumn("a", F.when(F.col("all") <= SMALL, 1).otherwise(F.ceil(2 * F.least("short_size", F.col("all") - F.col("most")) / SMALL)))
              .withColumn("b", F.when(F.col("all") <= SMALL, 1).otherwise(F.ceil(2 * F.col("all") / SMALL))))
    met = rows.join(groups.drop("n", "all", "short_size", "most"), "key").withColumn("first", F.expr("IF(by_key, short, component <> largest)"))
    node = lambda i, j: F.xxhash64("key", i.cast("long"), j.cast("long")).alias("node")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1)).alias("p")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).alias("q")
    second = met.select("key", "id", part("b"), every("a")).select(node(F.col("p"), F.col("q")), "id")
    return met.where("first AND b > 1").select("key", "id", part("a"), every("b")).select(node(F.col("q"), F.col("p")), "id").unionByName(second)


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """The smallest id that each linked id reaches: rows ``(id, component)``.

    Alternately every vertex ties its larger neighbours, then its smaller ones,
    to the smallest vertex in its neighbourhood, until only stars are left.
    """
    links = space.store(links.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("u"), "v").distinct()
        large = space.store(large, "large_star")
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array(F.struct("m", "v"), F.struct("m", F.col("u").alias("v")))).alias("e"))
        links = space.store(small.select(F.col("e.m").alias("u"), F.col("e.v").alias("v")).where("u <> v").distinct(), "small_star")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()
        if state == before:
            return links.select(F.col("v").alias("id"), F.col("u").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links (itself included),
    and ``kept`` marks that document.  Documents with equal shingle sets are one
    set in the trees, so copies cost nothing there.  Null and empty texts and
    texts of white space link to nothing.  A null id belongs to no component and
    is kept; rows that repeat an id share its result.
    """
    space = Workspace(docs.sparkSession, "neardup")
    rows = space.store(sketched(docs, id_col, text_col), "sketches")
    sets = space.store(rows.where("n_shingles > 0 AND id IS NOT NULL").groupBy("a", "b", "n_shingles", "sketch")
                       .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "sets")
    nodes, large = small_nodes(sets.select("id", "n_shingles", "sketch"), space)
    found = components(confirmed_links(docs, space.store(nodes, "nodes"), id_col, text_col, percent), space)
    more = remaining_links(docs, large, found, space, id_col, text_col, percent) if large is not None else None
    if more is not None:
        found = components(found.select(F.col("component").alias("u"), F.col("id").alias("v")).unionByName(more), space)
    # Only sets with a copy or a link differ from the default, the document itself.
    classes = (sets.join(found, "id", "left").where("copies > 1 OR component IS NOT NULL")
               .select("a", "b", F.coalesce("component", "id").alias("component")))
    joined = rows.select("id", "n_shingles", F.when(F.expr("n_shingles > 0 AND id IS NOT NULL"), F.col("a")).alias("a"), "b")
    joined = joined.join(space.store(classes, "classes"), ["a", "b"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents without those that link to one with a smaller id, all columns unchanged."""
    (drop,) = free_names(docs, "drop")
    gone = near_duplicates(docs, id_col, text_col, percent).where("NOT kept").select(F.col(id_col).alias(drop)).distinct()
    return docs.join(gone, F.col(id_col) == F.col(drop), "left_anti")
