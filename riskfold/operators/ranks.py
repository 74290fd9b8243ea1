"""Rank statistics over whole tables without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.aggregate import numeric_columns
from riskfold.operators.profile import fill_rates, melt


def running_totals(rows: DataFrame, groups: Sequence[str], order: str, values: Sequence[str], path: str) -> DataFrame:
    """Add ``up_to_<value>``: the sum over the group's rows up to and including each one by ``order``.

    The rows, whose ``order`` is distinct within a group, are stored at
    ``path`` in ranges, so a large group spreads over many tasks; only one sum
    for each group and range is carried on to the next.
    """
    rows.repartitionByRange(*groups, order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*groups, "range").agg(*[F.sum(v).alias(v) for v in values]).select(
        *groups, "range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values])
    within = Window.partitionBy(*groups, "range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(carried, [*groups, "range"]).select(
        *rows.columns, *[(F.sum(v).over(within) + F.col(f"before_{v}")).alias(f"up_to_{v}") for v in values])


def evaluate_thresholds(scored: DataFrame, label: str, probability: str, path: str) -> DataFrame:
    """Confusion counts, precision and recall at 0, 1, ... 100 percent, and the area under the ROC curve.

    Rows are labelled 0 or 1.  Ties between the classes count half in the area;
    a ratio with divisor 0 is null.
    """
    counts = scored.groupBy(F.col(probability).alias("p")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    p, near = F.col("p"), F.floor(F.col("p") * 100)
    # The highest percentage that the probability reaches, by the same comparison as a decision.
    reached = near + (p >= (near + 1) / 100).cast("int") - (p < near / 100).cast("int")
    won = F.col("pos").cast("double") * (F.col("up_to_neg") - F.col("neg") / 2)
    levels = running_totals(counts, [], "p", ["neg"], path).groupBy(reached.alias("id")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(won).alias("won"))
    # From here on there are 101 rows.
    table = scored.sparkSession.range(101).join(levels, "id", "left").fillna(0)
    above, everything = Window.orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    sums = table.select(F.col("id").cast("int").alias("threshold_percent"),
                        F.sum("pos").over(above).alias("true_positives"), F.sum("neg").over(above).alias("false_positives"),
                        F.sum("pos").over(everything).alias("all_pos"), F.sum("neg").over(everything).alias("all_neg"),
                        F.sum("won").over(everything).alias("won"))
    return sums.select(
        "threshold_percent", "true_positives", "false_positives",
        (F.col("all_neg") - F.col("false_positives")).alias("true_negatives"),
        (F.col("all_pos") - F.col("true_positives")).alias("false_negatives"),
        F.try_divide("true_positives", F.col("true_positives") + F.col("false_positives")).alias("precision"),
        F.try_divide("true_positives", "all_pos").alias("recall"),
        F.try_divide("won", F.col("all_pos").cast("double") * F.col("all_neg")).alias("auc"))


def distribution_distances(known: DataFrame, new: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """How far the values of each column differ between two tables, from 0 to 1.

    Numbers: the largest difference between the two cumulative distributions.
    Strings: half the summed differences between the levels' shares.  Nulls are
    left out of the distance and reported as missing shares; a side without any
    value gives a null distance.
    """
    numeric = set(numeric_columns(known))
    both = known.select(*columns, F.lit(True).alias("known")).unionByName(new.select(*columns, F.lit(False).alias("known")))
    distances = None
    for cast in ("double", "string"):
        names = [c for c in columns if (c in numeric) == (cast == "double")]
        if not names:
            continue
        counts = (melt(both, ["known"], names, "column_name", "value", cast).where(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.count_if("known").alias("k"), F.count_if(~F.col("known")).alias("n")))
        at = ["k", "n"]
        if cast == "double":
            counts, at = running_totals(counts, ["column_name"], "value", at, path), ["up_to_k", "up_to_n"]
        totals = counts.groupBy("column_name").agg(F.sum("k").alias("all_k"), F.sum("n").alias("all_n"))
        apart = F.abs(F.try_divide(at[0], "all_k") - F.try_divide(at[1], "all_n"))
        distance = F.max(apart) if cast == "double" else F.sum(apart) / 2
        part = counts.join(totals, "column_name").groupBy("column_name").agg(distance.alias("distance"))
        distances = part if distances is None else distances.unionByName(part)
    missing = F.try_divide(F.col("rows") - F.col("filled"), "rows")
    return (fill_rates(known, columns).select("column_name", missing.alias("known_missing"))
            .join(fill_rates(new, columns).select("column_name", missing.alias("new_missing")), "column_name")
            .join(distances, "column_name", "left"))
