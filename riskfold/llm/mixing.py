"""Mixing of sources to target weights by entropy balancing.

Each document gets a rate, the expected number of copies, such that every
group (a source, and any further attribute that is constrained) contributes
its target number of words while the rates stay as close as possible to one
common rate.  The rates have the form ``most * sigmoid(sum of the document's
multipliers)``: exponentially tilted odds between 0 and ``most`` copies.  The
multipliers solve a smooth convex dual problem with Newton steps.

With one constraint for each source the dual falls apart into one problem per
source; Spark solves them side by side in a table with a row per source, so
there may be any number of them.  Constraints that overlap (``balance``) share
one Hessian, whose numbers per pair of levels reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace, free_names

#: Levels of overlapping constraints that ``balance`` takes; their sums pass through the Spark driver.
MAX_GROUPS = 10_000

#: Parts by key hash of each size class of a source; the finest step of the rounding.
CELLS = 64

#: Size of a multiplier that means all copies or none.
BOUND = 40.0

#: Newton steps for each source; multipliers of 14, for rates within a millionth of a bound, take under 20.
STEPS = 40

NEW_COLUMNS = ["size", "source_size", "target", "copies"]


def words_in(text: str = "text") -> F.Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``; no share exceeds ``most`` times the source's ``words``, the excess is shared again.

    A share is the smaller of its cap and ``level * weight``.  The level rises
    from 0 by Newton steps, each one aggregation, until the shares sum up to
    the total; it can't overshoot, because their sum is concave in it.
    """
    cap, level = F.col("words") * most, 0.0
    while True:
        capped = cap <= F.lit(level) * F.col("weight")
        full, caps, open_weight = sources.agg(F.sum(F.when(capped, cap)), F.sum(cap), F.sum(F.when(~capped, F.col("weight")))).first()
        if not open_weight:
            break
        higher = (min(total, caps) - (full or 0.0)) / open_weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def tilted_rate(words: str, target: str, most: float) -> F.Column:
    """Copies expected of each document of a source, by Newton's method on the source's own dual problem.

    Where no words or all copies are wanted, no finite multiplier exists; ``BOUND`` stands for it.
    """
    rate = lambda multiplier: F.lit(most) / (1 + F.exp(-multiplier))

    def step(multiplier: F.Column, _: F.Column) -> F.Column:
        share = rate(multiplier) / most
        newton = (rate(multiplier) - F.col(target) / F.col(words)) / (most * share * (1 - share))
        return multiplier - F.greatest(F.lit(-4.0), F.least(F.lit(4.0), newton))

    limit = F.col(words) * most
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0), step)
    return rate(F.when(F.col(target) <= 1e-6 * limit, -BOUND).when(F.col(target) >= (1 - 1e-6) * limit, BOUND).otherwise(solved))


def balance(cells: DataFrame, size: str, targets: dict[str, dict], most: float = 2.0,
            tolerance: float = 1e-6, steps: int = 50) -> dict[str, dict]:
    """Multipliers per constrained column and level that make the expected words meet the targets.

    ``cells`` has the constrained columns and the words of each combination of
    levels; ``targets`` maps a column to its levels' target words.  Newton's
    method on the dual: gradient and Hessian are sums over the cells, computed
    by Spark in every step.  Levels at a bound (no words wanted, or ``most``
    times the words there are) have no finite multiplier; they are set to
    ``BOUND``, where the sigmoid is 0 or 1 in effect, and take no further part.
    """
    names = [(c, v) for c, levels in targets.items() for v in levels]
    if len(names) > MAX_GROUPS:
        raise ValueError(f"{len(names)} constrained levels; the dual is solved for {MAX_GROUPS} at most")
    place = {name: i for i, name in enumerate(names)}
    want = np.array([float(targets[c][v]) for c, v in names])
    spark, columns = cells.sparkSession, list(targets)
    for i, c in enumerate(columns):
        levels = spark.createDataFrame([(v, place[c, v]) for v in targets[c]], f"v{i} {cells.schema[c].dataType.simpleString()}, p{i} int")
        cells = cells.join(F.broadcast(levels), F.col(c).eqNullSafe(F.col(f"v{i}")))
    places = [F.col(f"p{i}") for i in range(len(columns))]
    cells = Workspace(spark, "mixing").store(cells.groupBy(*places).agg(F.sum(size).alias("words")), "levels")
    multiplier, free = np.zeros(len(names)), None
    for _ in range(steps):
        tilt = sum((F.element_at(F.lit(multiplier.tolist()), p + 1) for p in places), F.lit(0.0))
        rate = F.lit(most) / (1 + F.exp(-tilt))
        sums = (cells.groupBy(F.array(*places).alias("at"))
                .agg(F.sum(F.col("words") * rate).alias("taken"), F.sum(F.col("words") * rate * (1 - rate / most)).alias("slope")).collect())
        gradient, hessian = -want.copy(), np.zeros((len(names), len(names)))
        for row in sums:
            at = np.array(row["at"])
            gradient[at] += row["taken"]
            hessian[np.ix_(at, at)] += row["slope"]
        if free is None:  # all multipliers are 0, so every level has given half its most
            limit = 2 * (gradient + want)
            free = (want > tolerance * limit) & (want < (1 - tolerance) * limit)
            multiplier[~free] = np.where(want[~free] > 0.5 * limit[~free], BOUND, -BOUND)
            if not free.all():
                continue
        open_ = gradient[free]
        if np.all(np.abs(open_) <= tolerance * want[free]):
            break
        multiplier[free] -= np.clip(np.linalg.lstsq(hessian[np.ix_(free, free)], open_, rcond=None)[0], -4, 4)
    return {c: {v: float(multiplier[place[c, v]]) for v in targets[c]} for c in columns}


def round_group(lengths: np.ndarray, cells: np.ndarray, words: np.ndarray, rate: float) -> list[tuple[int, int, int]]:
    """Per size class of one source: its number, the copies that all get, and the cell below which documents get one more.

    Size classes go from long to short documents.  Each takes the run of its
    cells that comes nearest to what is due, and hands the difference on to the
    next class, so the shortest documents settle what the long ones left open.
    """
    order = np.lexsort((cells, -lengths))
    lengths, cells, words = lengths[order], cells[order], words[order]
    starts = np.flatnonzero(np.r_[True, lengths[1:] != lengths[:-1]])
    base, open_words, rows = int(rate), 0.0, []
    for start, end in zip(starts, [*starts[1:], len(lengths)], strict=True):
        reached = np.r_[0, np.cumsum(words[start:end])]
        due = open_words + (rate - base) * reached[-1]
        taken = int(np.argmin(np.abs(reached - due)))
        open_words = due - reached[taken]
        rows.append((int(lengths[start]), base, int(cells[start + taken - 1]) + 1 if taken else 0))
    return rows


def _rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rounding of each source, from its rate and its cells."""
    for batch in batches:
        plans = []
        for cells, rate in zip(batch.column("cells"), batch.column("rate").to_pylist(), strict=True):
            columns = [cells.values.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
            plans.append([{"class": c, "base": b, "limit": n} for c, b, n in round_group(*columns, rate)])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("of", "source_size", "target")), pa.array(plans, PLAN)],
                                         ["of", "source_size", "target", "plan"])


PLAN = pa.list_(pa.struct([("class", pa.int32()), ("base", pa.int32()), ("limit", pa.int32())]))


def mix(docs: DataFrame, targets: Callable[[DataFrame], DataFrame], source_col: str = "source", text_col: str = "text",
        key_col: str = "doc_id", most: float = 2.0) -> DataFrame:
    """All documents with ``size``, ``source_size``, ``target`` and ``copies``, the whole copies that the mix takes.

    ``targets`` receives a table with ``source`` and ``words`` (null is a source
    too) and returns it with ``target``, the words wanted of each.  Texts are
    words apart from white space; null and empty ones have size 0 and change no
    sum.  The choice of copies depends on the data alone, so reruns agree; equal
    rows are taken alike.  Columns of the input with one of the four names are
    replaced.
    """
    docs = docs.drop(*(set(NEW_COLUMNS) - {source_col, text_col, key_col}))
    length, cell, group = free_names(docs, "class", "cell", "group")
    sized = (docs.withColumn("size", words_in(text_col)).withColumn(length, F.floor(F.log2(F.col("size") + 1)).cast("int"))
             .withColumn(cell, F.pmod(F.xxhash64(key_col), F.lit(CELLS)).cast("int")))
    space = Workspace(docs.sparkSession, "mixing")
    # A source has at most CELLS cells for each power of two that a document's size can have.
    sources = space.store(
        sized.groupBy(F.col(source_col).alias("source"), F.col(length).alias("class"), F.col(cell).alias("cell")).agg(F.sum("size").alias("words"))
        .groupBy("source").agg(F.sum("words").alias("words"), F.collect_list(F.struct("class", "cell", "words")).alias("cells")), "sources")
    wanted = targets(sources.select("source", "words")).select(F.col("source").alias("of"), F.col("words").alias("source_size"),
                                                               F.col("target").cast("double").alias("target"))
    kind = sources.schema["source"].dataType.simpleString()
    rounded = space.store(
        wanted.withColumn("rate", F.when(F.col("source_size") > 0, tilted_rate("source_size", "target", most)).otherwise(0.0))
        .join(sources.select("source", "cells"), F.col("source").eqNullSafe(F.col("of"))).drop("source")
        .mapInArrow(_rounded, f"of {kind}, source_size bigint, target double, plan array<struct<class: int, base: int, limit: int>>")
        .select("of", "source_size", "target", F.inline("plan")), "rounded")
    rounded = rounded.toDF(group, "source_size", "target", f"{group}_class", "base_", "limit_")
    copies = F.col("base_") + F.when(F.col(cell) < F.col("limit_"), 1).otherwise(0)
    return (sized.join(rounded, F.col(source_col).eqNullSafe(F.col(group)) & (F.col(length) == F.col(f"{group}_class")))
            .select(*docs.columns, "size", "source_size", "target", copies.alias("copies")))
