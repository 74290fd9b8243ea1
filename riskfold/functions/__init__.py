"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from riskfold.functions.expressions import (
    INF,
    clamp_bin,
    guarded_divide,
    infinite_to_null,
    nan_to_null,
    positive_part,
    sanitize_name,
    sentinel_to_null,
    zero_filled,
)

__all__ = [
    "INF",
    "clamp_bin",
    "guarded_divide",
    "infinite_to_null",
    "nan_to_null",
    "positive_part",
    "sanitize_name",
    "sentinel_to_null",
    "zero_filled",
]
