"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one ``failures`` bit per rule, so that any policy (a set of enforced rules)
is applied later by a bitwise test, without reading the texts again, and the
effect of leaving a rule out is a count over failure patterns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.wordbytes import IS_SPACE, SHINGLE, window_hashes, word_hashes

#: Rule name and the condition under which a document fails it; the position is the bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "stutter": "100 * n_stutters > 30 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Enforced rules by policy version.
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "v1": ["few_words", "repeated_passages", "symbols", "capitals"],
    "v2": list(RULES),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_stutters"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text (null counts as empty)."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    starts_char = np.r_[np.ones(128, bool), np.zeros(64, bool), np.ones(64, bool)]
    windows = window_hashes(words := word_hashes(text))
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(times[where] > 1)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + SHINGLE, -1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    capitals = int(counts[65:91].sum())
    return (
        len(words), int(counts[starts_char & ~IS_SPACE].sum()), int(counts[_IS_SYMBOL].sum()), len(lines) - len(set(lines)),
        int(np.count_nonzero(np.cumsum(covered) > 0)), len(lines), capitals + int(counts[97:123].sum()), capitals,
        int(np.count_nonzero(words[1:] == words[:-1])),
    )


def mask(rules: Iterable[str]) -> int:
    """The failure bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _with_measures(rows: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of the rows and the measurements of their texts, then the failure bits."""
    schema = rows.select(*keep).schema

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary())
            values = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, values.T)], [*keep, *MEASURES])

    for name in MEASURES:
        schema = schema.add(name, "long")
    bits = " + ".join(f"IF({test}, {1 << bit}L, 0L)" for bit, test in enumerate(RULES.values()))
    return rows.mapInArrow(measured, schema).withColumn("failures", F.expr(bits))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``.

    Null and empty texts have no words and fail ``few_words``.  Repeated rows
    are judged alike, each on its own; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _with_measures(rows, "text", ["id"]).withColumnRenamed("id", id_col)


def passes(policy: str, failures: str = "failures") -> F.Column:
    """Whether a ledger row passes every rule that the policy enforces."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents that fail it, and documents that only it rejects.

    ``only`` is how many documents more would pass without the rule.
    """
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]]))
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", each).groupBy("r.rule")
            .agg(F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))


def keep_good(docs: DataFrame, policy: str = "v2", text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns unchanged, whatever their names."""
    held = [f"column_{i}" for i in range(len(docs.columns))]
    rows = _with_measures(docs.toDF(*held), held[docs.columns.index(text_col)], held)
    return rows.where(passes(policy)).select(*held).toDF(*docs.columns)
