"""An exact Jaccard join of n-gram sets by vertical partitioning.

All n-grams are put in one global order, rare ones first.  Cut points divide the
order into fragments, and every set into segments.  The overlap of two sets is
counted fragment by fragment, and the partial counts are summed per pair.

Only pairs that can reach the threshold are counted.  A set most of whose
n-grams occur nowhere else links to nothing; two linked sets share one of the
rarest n-grams of both.  In a group with a common rare n-gram every set first
meets the group's leader only, the set with the fewest n-grams of its own: edits
make rare n-grams, so this is the one that the near copies of a family are closest
to, and they join up without meeting in all pairs.  What is still in different
components then meets in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.neardup import components
from riskfold.llm.tables import Workspace
from riskfold.llm.wordbytes import mix, shingle_set

#: Links need 100 * |A & B| >= PERCENT * |A | B|.
PERCENT = 85

#: Words of an n-gram.
SIZE = 4

#: Parts that the global order is cut into.
FRAGMENTS = 4

#: Rounds in which sets meet only the leaders of their groups.
LEADERS = 2

#: Sets are dealt into parts of about this many n-grams to be compared.
PART_GRAMS = 1_000_000

#: Share of a set, beyond the least prefix, in which rare n-grams are told from shared ones first.
MARGIN = 15


def ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document ``(id, text)``: ``id``, ``n`` n-grams and a 128-bit identity ``a``, ``b`` of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch.column("text")]
            sums = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for salt in (0x51ED, 0xA7C3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums)], ["id", "n", "a", "b"])

    return docs.mapInArrow(run, "id long, n long, a long, b long")


def needed(n: int, percent: int) -> int:
    """The least overlap of a set of ``n`` with a linked one."""
    return (percent * n + 99) // 100


def shared_in_head(n: int) -> int:
    return max(1, MARGIN * n // 100)


def ngrams(docs: DataFrame, size: int, head_percent: int | None = None) -> DataFrame:
    """A row ``(id, gram)`` for every n-gram of each set, or for its smallest hashes only.

    With ``head_percent`` a set gives its first ones in the order of hashes, so many
    that any two sets linked at that threshold have ``shared_in_head`` of them in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = [shingle_set(text.as_py(), size) for text in part.column("text")]
                if head_percent:
                    sets = [s[: len(s) - needed(len(s), head_percent) + shared_in_head(len(s)) + 1] for s in sets]
                ids = np.repeat(part.column("id").to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "gram"])

    return docs.mapInArrow(run, "id long, gram long")


def ordered_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int, space: Workspace) -> DataFrame:
    """The sets that can have links: ``id``, ``n`` and ``grams``, those that other sets have too.

    ``grams`` holds ``(times, gram)`` in the global order: by the number of sets that have the n-gram.
    """
    heads = ngrams(docs, size, percent)
    shared = heads.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("gram")
    likely = (heads.join(shared, "gram").groupBy("id").agg(F.count(F.lit(1)).alias("hits")).join(sets, "id")
              .where(f"hits >= GREATEST(1, {MARGIN} * n DIV 100)").select("id", "n"))
    likely = space.store(likely, "likely")
    grams = ngrams(docs.join(likely.select("id"), "id", "left_semi"), size)
    times = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    rows = grams.join(times, "gram").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("times", "gram"))).alias("grams"))
    return space.store(rows.join(likely, "id").where(f"100 * size(grams) >= {percent} * n"), "ordered")


def segments(ordered: DataFrame, fragments: int) -> DataFrame:
    """The sets cut where the global order is cut: rows ``(id, fragment, grams)``; each fragment has about as many n-grams."""
    position = "CAST({0}.times AS double) + {0}.gram / 18446744073709551616D + 0.5D"
    flat = ordered.select(F.explode("grams").alias("g")).selectExpr(f"{position.format('g')} AS position")
    cuts = flat.approxQuantile("position", [i / fragments for i in range(1, fragments)], 0.01) or [0.0]
    bounds = zip(["-Infinity", *map(repr, cuts)], [*map(repr, cuts), "Infinity"], strict=True)
    parts = [f"transform(filter(grams, g -> {position.format('g')} >= double('{low}') AND {position.format('g')} < double('{high}')), g -> g.gram)"
             for low, high in bounds]
    return ordered.selectExpr("id", f"posexplode(array({', '.join(parts)})) AS (fragment, grams)").where("size(grams) > 0")


def common_grams(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The n-grams in common of each pair ``(u, v, both)`` among the segments ``(id, grams)`` of one fragment."""
    order = np.argsort(sets.column("id").to_numpy())
    grams = sets.column("grams").combine_chunks().take(pa.array(order))
    ids, ends = sets.column("id").to_numpy()[order], np.cumsum(grams.value_lengths().to_numpy())
    codes = np.unique(grams.flatten().to_numpy(), return_inverse=True)[1]
    of_u, of_v = pairs.column("u").to_numpy(), pairs.column("v").to_numpy()
    # A set without n-grams in this fragment has nothing in common here.
    here = np.flatnonzero(np.isin(of_u, ids) & np.isin(of_v, ids))
    here = here[np.argsort(of_u[here], kind="stable")]
    first, second = np.searchsorted(ids, of_u[here]), np.searchsorted(ids, of_v[here])
    starts, mark, common = np.r_[0, ends[:-1]], np.zeros(len(codes) + 1, bool), np.zeros(len(here), np.int64)
    bounds = np.r_[np.flatnonzero(np.diff(first, prepend=-1)), len(first)]
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = codes[starts[first[low]] : ends[first[low]]]
        mark[own] = True
        for at in range(low, high, 1000):
            others = second[at : min(at + 1000, high)]
            lengths = ends[others] - starts[others]
            before = np.cumsum(lengths) - lengths
            common[at : at + len(others)] = np.add.reduceat(mark[codes[np.repeat(starts[others] - before, lengths) + np.arange(lengths.sum())]], before, dtype=np.int64)
        mark[own] = False
    met = common > 0
    return pairs.select(["u", "v", "both"]).take(pa.array(here[met])).append_column("common", pa.array(common[met]))


def linked(pairs: DataFrame, parts: DataFrame, percent: int, fragments: int, deal: int) -> DataFrame:
    """Those of the pairs ``(u, v, both)`` that link; ``both`` is the sum of their sizes.

    Every fragment gives its own count of common n-grams; the counts are summed
    per pair.  Both sides are dealt into ``deal`` parts, so no task gets many
    sets, and a set is sent at most so many times, however many partners it has.
    """
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(deal))
    pairs = pairs.withColumn("cell", part("u") * deal + part("v"))
    members = pairs.select(F.col("cell").alias("of"), F.explode(F.array("u", "v")).alias("id")).distinct().join(parts, "id")
    everywhere = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1))))
    partial = everywhere.groupBy("cell", "fragment").cogroup(members.withColumnRenamed("fragment", "at").groupBy("of", "at")).applyInArrow(
        common_grams, "u long, v long, both long, common long")
    return partial.groupBy("u", "v", "both").agg(F.sum("common").alias("common")).where(f"100 * common >= {percent} * (both - common)").select("u", "v")


def all_links(ordered: DataFrame, percent: int, fragments: int, space: Workspace) -> DataFrame:
    """The component ``(id, component)`` of every set that has a link."""
    parts = space.store(segments(ordered, fragments), "segments")
    deal = (ordered.agg(F.sum(F.size("grams"))).first()[0] or 0) // PART_GRAMS + 4
    # Of two linked sets, both have their first common n-gram at one of these places; n-grams of one set alone come first.
    rarest = f"slice(grams, 1, greatest(0, CAST(size(grams) - ({percent} * n + 99) DIV 100 + 1 AS int)))"
    keys = ordered.selectExpr("id", "n", "size(grams) AS shared", f"posexplode({rarest}) AS (place, g)")
    keys = space.store(keys.select("id", "n", F.col("g.gram").alias("gram"), (F.col("shared") - F.col("place")).alias("rest")), "keys")
    alike = f"100 * least(n, n_u) >= {percent} * greatest(n, n_u)"
    found, links, last, turn = None, None, False, 0
    while True:
        turn += 1
        # At first the leader is the set with the largest share of n-grams more common than the group's, later on any one.
        drawn = F.struct(-F.col("rest") / F.col("n"), F.xxhash64("id")) if turn == 1 else F.xxhash64("id", "gram")
        at = keys.withColumn("component", F.col("id")) if found is None else keys.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        unsettled = at.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.min_by(F.struct("id", "n", "component"), drawn).alias("leader")).where("low < high")
        if last:
            other = at.join(unsettled.select("gram"), "gram")
            u = other.select("gram", *(F.col(c).alias(f"{c}_u") for c in ("id", "n", "component", "rest")))
            # What comes after the common n-gram bounds the overlap.
            reach = f"(100 + {percent}) * least(rest, rest_u) >= {percent} * (n + n_u)"
            pairs = other.join(u, "gram").where(f"component_u < component AND {alike} AND {reach}").select(F.col("id_u").alias("u"), F.col("id").alias("v"), F.expr("n + n_u AS both"))
        else:
            leader = unsettled.select("gram", *(F.col(f"leader.{c}").alias(f"{c}_u") for c in ("id", "n", "component")))
            pairs = at.join(leader, "gram").where(f"component_u <> component AND {alike}").select(F.col("id_u").alias("u"), F.col("id").alias("v"), F.expr("n + n_u AS both"))
        new = space.store(linked(space.store(pairs.distinct(), "pairs"), parts, percent, fragments, deal), "linked")
        nothing = new.isEmpty()
        if not nothing:
            links = new if links is None else links.unionByName(new)
            found = components(links, space)
        if last:
            return found
        last = nothing or turn == LEADERS


def join_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE, percent: int = PERCENT,
              fragments: int = FRAGMENTS) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id it reaches over links.

    A document's set has its distinct runs of ``size`` words, A-Z lowered, or
    its whole word sequence if it is shorter; links need ``percent`` of the
    union in common, counted exactly.  Null texts and texts without words have
    no n-grams and link to nothing; equal sets always link.  A null id has a
    null component; rows that repeat an id should repeat its text.
    """
    space = Workspace(docs.sparkSession, "ngramjoin")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = space.store(ngram_sets(texts, size), "sets")
    sets = space.store(rows.where("n > 0 AND id IS NOT NULL").groupBy("a", "b", "n").agg(F.min("id").alias("id")), "distinct")
    found = all_links(ordered_sets(texts.where("id IS NOT NULL"), sets.select("id", "n"), size, percent, space), percent, fragments, space)
    classes = sets if found is None else sets.join(found, "id", "left").withColumn("id", F.coalesce("component", "id"))
    joined = rows.join(classes.select("a", "b", "n", F.col("id").alias("component")), ["a", "b", "n"], "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                         F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
