"""Approximate nearest neighbours by a forest of sorted hash strings.

The vectors are dealt into blocks.  In a block every tree sorts the vectors by a
long string of bits, the sides of random hyperplanes through the block's mean.
A query descends each tree to the longest prefix it shares with any vector,
then all trees ascend together, one bit at a time, until enough distinct
candidates share a prefix with it; these are compared exactly.  The best of all
blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Trees of a block, and bits of a hash string.
TREES, BITS = 96, 24

#: Vectors of a block, and queries that are answered together.
BLOCK, QUERIES = 5_000, 2_000

#: Candidates to gather, as a share of a block.  High-dimensional vectors that are
#: nearly as far from each other as from random ones need a large share.
SHARE = 0.35


class Forest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 1):
        self.vectors, self.bits = vectors, bits
        self.centre = vectors.mean(0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits)).astype(np.float32)
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as a number whose leading bits are its prefix."""
        centred, weights = (vectors - self.centre).astype(np.float32), 1 << np.arange(self.bits - 1, -1, -1)
        return np.stack([((centred @ planes) > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query the rows that the ascent has gathered when they are enough, or all rows."""
        codes = self.codes(queries)
        ranges = []  # by number of bits given up: start and end in each tree's array for each query
        for up in range(self.bits + 1):
            low = (codes >> up) << up
            ranges.append([(np.searchsorted(s, c), np.searchsorted(s, c + (1 << up))) for s, c in zip(self.sorted, low, strict=True)])
        spans = np.array(ranges)  # up, tree, (start, end), query
        for q in range(len(queries)):
            counts = (spans[:, :, 1, q] - spans[:, :, 0, q]).sum(1)
            found = np.zeros(len(self.vectors), bool)
            # Fewer rows in all trees together than are wanted can't be enough distinct ones.
            for up in range(min(int(np.searchsorted(counts, enough)), self.bits), self.bits + 1):
                for order, (start, end) in zip(self.order, spans[up, :, :, q], strict=True):
                    found[order[start:end]] = True
                if np.count_nonzero(found) >= enough:
                    break
            yield np.flatnonzero(found)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float = SHARE) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query in one block, by Euclidean distance, ties to the smaller id.

    ``ids`` ascend.
    """
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    same = pd.Series([v.tobytes() for v in vectors])
    chosen = (same.groupby(same).cumcount() <= k).to_numpy()
    ids, vectors = ids[chosen], vectors[chosen]
    forest, out = Forest(vectors), []
    enough = min(len(ids), max(50 * k, int(share * len(ids))))
    for query_id, query, rows in zip(query_ids, queries, forest.candidates(queries, enough), strict=True):
        rows = rows[ids[rows] != query_id]
        near = vectors[rows] - query
        distances = np.sqrt(np.einsum("ij,ij->i", near, near))
        best = np.lexsort((ids[rows], distances))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": distances[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``(id, vector)`` without vectors that are null, zero or hold null or non-finite components."""
    v = F.col("vector")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``k`` nearest found for each query row: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``is_query`` tests the column ``id``.  A query is never its own neighbour;
    with fewer than ``k`` other vectors all are returned.  Unusable vectors take
    no part, and vectors of another length than the query's are left to other
    searches: only equal lengths are compared.  Blocks and groups of queries
    have a fixed size, so a task's memory doesn't grow with the table.
    """
    rows = usable(vectors, id_col, vector_col).withColumn("length", F.size("vector"))
    n, queries = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, groups = n // BLOCK + 1, queries // QUERIES + 1
    spread = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    data = rows.withColumn("block", spread(blocks)).withColumn("group", every(groups))
    asked = rows.where(is_query).withColumn("group", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    keys = ["length", "block", "group"]

    def search(part: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if part.empty or questions.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        part = part.sort_values("id")
        return search_block(part["id"].to_numpy(), np.stack(part["vector"]), questions["id"].to_numpy(), np.stack(questions["vector"]), k, share)

    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
