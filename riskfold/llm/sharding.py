"""Sharding by histogram sort.

Rows are ordered by a key of hexadecimal digits.  The shard boundaries are
found before any row moves: each pass counts the exact bytes below a set of
candidate boundaries, and only the ranges that hold a wanted splitter are
probed again, one group of digits deeper, until every splitter is within the
tolerance.  The rows are then exchanged once.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace, free_names

#: Hexadecimal digits resolved by one pass: 4,096 candidate boundaries in each open range.
DIGITS = 3

#: Sorts after every hexadecimal digit, so that prefix + END lies above all keys with the prefix.
END = "g"

#: Ranges that one shard's rows are numbered in.
PARTS = 4


def splitters(rows: DataFrame, key: str, size: str, shards: int, tolerance: float = 1e-3) -> list[str]:
    """The ``shards - 1`` boundaries that divide the summed sizes evenly; a row at a boundary is above it.

    ``key`` holds hexadecimal strings of one length.  A splitter is settled when
    the bytes below it are within ``tolerance`` of a shard's share, or when the
    whole key is used: rows with equal keys are never parted.  The driver sees
    at most 4,096 sums for each range that still holds an open splitter.
    """
    length, total = rows.select(F.max(F.length(key)), F.sum(size)).first()
    if not total:
        return [END] * (shards - 1)
    slack, found = tolerance * total / shards, {}
    open_ranges = {i: ("", 0) for i in range(1, shards)}  # by splitter: the prefix it lies in, the bytes below that
    for depth in range(DIGITS, length + DIGITS, DIGITS):
        if not open_ranges:
            break
        inside = F.substring(key, 1, depth - DIGITS).isin(sorted({prefix for prefix, _ in open_ranges.values()}))
        children = defaultdict(list)
        for name, n in rows.where(inside).groupBy(F.substring(key, 1, depth)).agg(F.sum(size)).collect():
            children[name[: depth - DIGITS]].append((name, n))
        for i, (prefix, below) in list(open_ranges.items()):
            goal = i * total / shards
            for name, n in sorted(children[prefix]):
                if below + n > goal:
                    break
                below += n
            under, over = goal - below, below + n - goal
            if min(under, over) <= slack or depth >= length:
                found[i] = name if under <= over else name + END
                del open_ranges[i]
            else:
                open_ranges[i] = (name, below)
    return sorted(found.values())


def range_of(key: str, bounds: list[str]) -> F.Column:
    """Number of boundaries at or below the key, looked up by the key's first digits."""
    table, below = [], 0
    for digits in product("0123456789abcdef", repeat=DIGITS):
        own = [b for b in bounds if b[:DIGITS] == "".join(digits)]
        table.append({"below": below, "own": own})
        below += len(own)
    ranges = F.from_json(F.lit(json.dumps(table)), "array<struct<below int, own array<string>>>")
    entry = F.element_at(ranges, F.conv(F.substring(key, 1, DIGITS), 16, 10).cast("int") + 1)
    return entry["below"] + F.size(F.filter(entry["own"], lambda bound: bound <= F.col(key)))


def hex_key(*columns: str) -> F.Column:
    """An evenly spread sort key: the columns' 64-bit hashes as hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in columns)))


def shard_by_bytes(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id",
                   overhead: int = 16, tolerance: float = 1e-3) -> DataFrame:
    """All documents with ``size``, ``shard`` and ``slot``, the position within the shard, gapless from 0.

    Shards hold nearly equal bytes (text plus ``overhead`` for each row).  The
    order is by hash of the text, then of the id: equal texts lie side by side,
    which compresses well, and a group of copies larger than a shard is still
    divided.  Null texts count as empty; rows equal in both columns stay in one
    shard.  Input columns named as the new ones are replaced.
    """
    docs = docs.drop(*({"size", "shard", "slot"} - {text_col, id_col}))
    key, part = free_names(docs, "key", "part")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + overhead
    keys = Workspace(docs.sparkSession, "sharding").store(docs.select(hex_key(text_col, id_col).alias("key"), size.alias("size")), "keys")
    # Each shard is cut into ranges whose rows are numbered side by side; the ranges' row counts give the offsets.
    bounds = splitters(keys, "key", "size", shards * PARTS, tolerance)
    counts = dict(keys.groupBy(range_of("key", bounds)).count().collect())
    offsets = []
    for i in range(shards):
        offsets += accumulate([counts.get(i * PARTS + j, 0) for j in range(PARTS - 1)], initial=0)
    placed = docs.withColumn("size", size).withColumn(key, hex_key(text_col, id_col)).withColumn(part, range_of(key, bounds))
    within = F.row_number().over(W.partitionBy(part).orderBy(key))
    start = F.element_at(F.lit(offsets), F.col(part) + 1)
    return placed.withColumn("slot", (start + within - 1).cast("long")).select(
        *docs.columns, "size", F.floor(F.col(part) / PARTS).cast("int").alias("shard"), "slot")
