"""Importance resampling towards a target distribution.

Documents are weighed by how much likelier their hashed n-grams are under a
target text collection than under the corpus itself, and a share of them is
drawn without replacement by adding Gumbel noise to the weights.

The texts of a batch are joined with a separator that no word contains.  One
regular-expression pass finds the words of all of them, and each word's position
among the document offsets tells whose it is, which also masks n-grams that
would run from one document into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace
from riskfold.operators.ranks import running_totals

#: Hashed n-grams are counted in this many buckets.
BUCKETS = 10_000

#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20

#: Digits, lower-case letters and all bytes of characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Texts are joined until they reach this many bytes; a longer text stands alone.
JOINED_BYTES = 4 << 20


def joined_texts(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, A-Z lowered and null as empty, in lists of about ``JOINED_BYTES``."""
    part, size = [], 0
    for text in texts:
        part.append((text or b"").lower())
        size += len(part[-1])
        if size >= JOINED_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def hashed_ngrams(texts: list[bytes], longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number and bucket of every run of 1 to ``longest`` words, and each document's number of words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    joined = b"\0".join(texts)
    starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    words = np.fromiter(((*m.span(), crc32(m[0])) for m in WORD.finditer(joined)), [("at", np.int64), ("end", np.int64), ("code", np.uint32)])
    owner = np.searchsorted(starts, words["at"], "right") - 1
    owners, codes = [owner], [words["code"]]
    if longest > 1:
        spaced = [b" " + joined[at:end] for at, end in zip(words["at"].tolist(), words["end"].tolist(), strict=True)]
        for n in range(2, longest + 1):
            # The checksum of a longer run goes on from that of the run without its last word.
            codes.append(np.fromiter(map(crc32, spaced[n - 1 :], codes[-1].tolist()), np.uint32))
            owners.append(np.where(owner[: len(codes[-1])] == owner[n - 1 :], owner[n - 1 :], -1))
    owners, codes = np.concatenate(owners), np.concatenate(codes)
    inside = owners >= 0
    return owners[inside], (codes[inside] % np.uint32(buckets)).astype(np.int64), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in joined_texts(batch.column(0).to_pylist()):
                total += np.bincount(hashed_ngrams(part, longest, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most one row per bucket
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"]] = rows["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_features`` and ``weight``, the rounded-down mean gain of its n-grams (none: 0)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], [], []
            for part in joined_texts(batch.column(1).to_pylist()):
                owner, bucket, words = hashed_ngrams(part, longest, len(gains))
                features = np.bincount(owner, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owner, gains[bucket])
                for column, values in zip(columns, (words, features, total // np.maximum(features, 1)), strict=True):
                    column.append(values)
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in columns)],
                                                 [id_col, "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(weigh, f"`{id_col}` long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", longest: int = 1, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier the closer they are to ``target``.

    One row per document: ``id_col``, ``n_features``, ``weight``, ``score``
    (the weight with noise that depends on ``seed`` and the id alone) and
    ``rank``, 1 for the highest score drawn and null for documents not drawn;
    ties go to the smaller id.  A null or wordless text has no features, weighs
    0 and isn't drawn.  Rows that repeat an id share its noise and are drawn
    separately.  An empty target leaves nearly uniform weights.
    """
    space = Workspace(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = space.store(importance_weights(docs, gains, id_col, text_col, longest).withColumn("score", score), "weights")
    enough = F.col("n_words") >= least_words
    quota = weighed.where(enough).count() * percent // 100
    order = F.struct((-F.col("score")).alias("score"), F.col(id_col).alias("id"))
    ranked = running_totals(weighed.where(enough).withColumn("order", order).withColumn("one", F.lit(1).cast("long")),
                            [], "order", ["one"], f"{space.path}/ranges")
    drawn = ranked.select(id_col, "n_features", "weight", "score", F.when(F.col("up_to_one") <= quota, F.col("up_to_one")).alias("rank"))
    return drawn.unionByName(weighed.where(~enough).select(id_col, "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))
