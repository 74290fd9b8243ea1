"""Scalar expressions with the numeric rules of the feature recipes.

* Division keeps the signed infinity of ``x/0`` and gives null for
  ``0/0`` or a null operand (plain ``/`` raises under ANSI mode and
  ``try_divide`` would turn every ``x/0`` into null).
* NaN never leaves an expression: it becomes null, since Spark orders NaN
  above every number and lets it spread through ``avg`` and ``max``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Characters kept in a clean column name: ASCII letters, digits and underscore.
_NAME_JUNK = re.compile(r"[^A-Za-z0-9_]+")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x) -> Column:
    """NaN to null for a floating-point column."""
    return F.nanvl(_c(x), F.lit(None).cast("double"))


def guarded_divide(a, b) -> Column:
    """``a / b`` as a double; ``x/0`` is ±inf by the sign of x, ``0/0`` null."""
    a, b = _c(a).cast("double"), _c(b).cast("double")
    by_zero = F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF))
    return nan_to_null(F.when(b == 0, by_zero).otherwise(a / b))


def positive_part(x) -> Column:
    """``x`` when it is positive, else 0; null counts as not positive."""
    x = _c(x)
    return F.when(x > 0, x).otherwise(F.lit(0).cast("double")).cast("double")


def zero_filled_sql(name: str) -> str:
    """SQL for column ``name`` as a double with null, NaN and ±inf set to 0."""
    d = f"CAST(`{name.strip('`')}` AS DOUBLE)"
    return f"coalesce(CASE WHEN isnan({d}) OR abs({d}) = double('inf') THEN 0D ELSE {d} END, 0D)"


def zero_filled(x) -> Column:
    """Null, NaN and ±inf to 0, as a double.  A column name is turned into one
    SQL expression, which keeps plans over hundreds of columns cheap to build."""
    if isinstance(x, str):
        return F.expr(zero_filled_sql(x))
    x = x.cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(0.0)).otherwise(x)


def clamp_bin(x, lo, width, bins: int) -> Column:
    """Equal-width bin of ``x``: ``min(bins - 1, floor((x - lo) / width))``."""
    return F.least(F.floor((_c(x) - _c(lo)) / _c(width)), F.lit(bins - 1)).cast("int")


def sanitize_name(name: str) -> str:
    """Drop every character other than ASCII letters, digits and ``_``."""
    return _NAME_JUNK.sub("", name)


def infinite_to_null(x) -> Column:
    """Both infinities (and NaN) to null, as a double."""
    x = _c(x).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(None).cast("double")).otherwise(x)


def sentinel_to_null(x, sentinel: int = 365243) -> Column:
    """The "never" day sentinel to null, other values unchanged."""
    x = _c(x)
    return F.when(x != F.lit(sentinel), x)
