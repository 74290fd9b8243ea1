"""Per-key summaries driven by a spec of column -> statistics.

A spec is a list of ``(column, [STAT, ...])`` pairs; output columns are
named ``<prefix><column>_<STAT>``.  Statistics skip nulls and count every
row, repeats included:

* ``SUM`` of no value is 0, and a segment with no rows stays null;
* ``MEAN`` and ``VAR`` (sample variance, null under two values) are
  null when undefined, e.g. over infinities of both signs;
* ``SIZE`` counts rows, ``NUNIQUE`` distinct non-null values.

All statistics of one table go into a single ``groupBy().agg()``, so a
key is shuffled once after map-side partial aggregation; that partial
step is what keeps a key holding a third of all rows cheap.  Segments
(e.g. active loans only) are conditional aggregates inside the same
aggregation rather than extra group-bys and joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


Spec = Sequence[tuple[str, Sequence[str]]]

STATS = ("MIN", "MAX", "MEAN", "SUM", "VAR")


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stat_sql(col: str, stat: str, dtype, pred: str | None = None) -> str:
    """SQL for one statistic of ``col``, optionally over rows where ``pred`` holds.

    Statistics are written as SQL text so that hundreds of them cost one
    call into the JVM each while the plan is built.
    """
    c = f"`{col}`" if pred is None else f"CASE WHEN {pred} THEN `{col}` END"
    floating = isinstance(dtype, (DoubleType, FloatType))
    null = "CAST(NULL AS DOUBLE)"
    if stat == "MIN":
        e = f"min({c})"
    elif stat == "MAX":
        e = f"max({c})"
    elif stat == "MEAN":
        e = f"nanvl(avg({c}), {null})"
    elif stat == "SUM":
        e = f"coalesce(sum({c}), CAST(0 AS {dtype.simpleString()}))"
        e = f"nanvl({e}, {null})" if floating else e
    elif stat == "VAR":
        e = f"nanvl(var_samp({c}), {null})"
    elif stat == "SIZE":
        e = "count(1)" if pred is None else f"count_if({pred})"
    elif stat == "NUNIQUE":
        e = f"count(DISTINCT {c})"
    else:
        raise ValueError(f"unknown statistic {stat}")
    if pred is not None and stat != "SIZE":
        # A segment without rows leaves every statistic null, sums included.
        e = f"CASE WHEN count_if({pred}) > 0 THEN {e} END"
    return e


def stat_expr(df: DataFrame, col: str, stat: str, pred: str | None = None, types: dict | None = None) -> Column:
    """One statistic of ``col`` as a column, optionally restricted by the SQL predicate ``pred``."""
    types = types or _types(df)
    return F.expr(stat_sql(col, stat, types[col], pred))


def spec_columns(df: DataFrame, spec: Spec, prefix: str, pred: str | None = None) -> list[Column]:
    types = _types(df)
    return [
        stat_expr(df, col, stat, pred, types).alias(f"{prefix}{col}_{stat}")
        for col, stats in spec
        for stat in stats
    ]


def multi_agg(df: DataFrame, key: str | list[str], spec: Spec, prefix: str = "",
              extra: Iterable[Column] = ()) -> DataFrame:
    """``groupBy(key)`` with every statistic of ``spec`` plus ``extra`` columns."""
    return df.groupBy(key).agg(*spec_columns(df, spec, prefix), *extra)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in skip]


def to_long(wide: DataFrame, ids: list[str], value_columns: list[str],
            name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``value_columns`` into ``(name, value)`` rows as doubles."""
    cast = wide.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in value_columns])
    return cast.unpivot(ids, value_columns, name, value)


def indicator_stats(k: Column, n: Column) -> dict[str, Column]:
    """The five statistics of a 0/1 indicator from its count ``k`` of ones in ``n`` rows.

    Equal to aggregating the indicator itself, but needs only one count per
    level instead of five aggregates per level.
    """
    return {
        "MIN": (k == n).cast("int"),
        "MAX": (k > 0).cast("int"),
        "MEAN": k / n,
        "SUM": k.cast("bigint"),
        "VAR": F.when(n > 1, (k * (n - k)).cast("double") / (n * (n - 1))),
    }


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value, for tables where rows sharing a key are copies.

    Written as a grouped ``first`` of the other columns packed in a struct;
    unlike ``dropDuplicates(subset)`` this also composes with ``exceptAll``
    on Spark 4.1.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    packed = df.groupBy(*keys).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("__row"))
    return packed.select(*keys, "__row.*").select(*[F.col(f"`{c}`") for c in df.columns])
