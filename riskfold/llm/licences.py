"""Licence statements in documents, found by a trained paragraph classifier.

Paragraphs (lines, long ones in overlapping windows of words) become sparse
vectors of hashed words and word pairs.  A
multinomial logistic regression separates the licence families and ordinary
text.  It is trained on variations of known notices and on paragraphs of the
corpus; a held-out part of these sets the probability from which a prediction
counts, and everything below it is unknown.  A prediction stands only if the
paragraph also agrees with one of the family's notices word for word in large
part.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.wordbytes import mix, word_hashes

#: Short notices by licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "This project is released under the Apache 2.0 license",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "This software is licensed under the terms of the MIT license", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Released under the GPL, version 2 or later", "SPDX-License-Identifier: GPL-3.0-or-later",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0", "Available under the CC-BY license"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0",
                 "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0",
                 "Available under CC-BY-NC for non-commercial use"],
    "reserved": ["All rights reserved", "Copyright, all rights reserved. No part of this publication may be reproduced without permission"],
}

FAMILIES = ["none", *NOTICES]

#: Size of the feature space, variations of each notice, and corpus paragraphs that the training may use.
FEATURES, VARIATIONS, PARAGRAPHS = 1 << 14, 25, 3_000

#: Share of wrong predictions among accepted ones that calibration allows on held-out paragraphs.
ERROR = 0.01

#: Words by which a window moves on in a long line; it spans twice as many.
STEP = 12

#: Share of a notice's words and word pairs that a paragraph must contain to confirm it.
AGREEMENT = 0.6

#: Letters in lower case, digits kept, other ASCII characters blank; a line feed becomes a word of its own.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 10 if c == 10 else 32 for c in range(256))
_BREAK = word_hashes(b"\x01")[0]


def grams(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word pairs of a text, and the line and place in the line where each begins."""
    words = word_hashes((text or b"").translate(_PLAIN).replace(b"\n", b" \x01 "))
    breaks = words == _BREAK
    line, at = np.cumsum(breaks), np.arange(len(words))
    place = at - np.maximum.accumulate(np.where(breaks, at + 1, 0)) if len(words) else at
    single, pair = np.flatnonzero(~breaks), np.flatnonzero(~(breaks[:-1] | breaks[1:]))
    where = np.r_[single, pair]
    return np.r_[words[single], mix(words[pair] * np.uint64(3) + words[pair + 1])] if len(pair) else words[single], line[where], place[where]


def _vector(text: str):
    hashes = grams(text.replace("\n", " ").encode())[0]
    at, n = np.unique(hashes % np.uint64(FEATURES), return_counts=True)
    return Vectors.sparse(FEATURES, dict(zip(at.tolist(), (n / np.sqrt(max(1, len(hashes)))).tolist(), strict=True)))


def agreement(hashes: np.ndarray, family: str) -> float:
    """The largest share of one of the family's notices that the hashes contain."""
    return max(float(np.isin(notice, hashes).mean()) for notice in _NOTICE_GRAMS[family])


_NOTICE_GRAMS = {family: [np.unique(grams(n.encode())[0]) for n in notices] for family, notices in NOTICES.items()}


class Model:
    """Weights by feature and family, their intercepts, and the least probability that counts."""

    def __init__(self, weights: np.ndarray, intercepts: np.ndarray, threshold: float = 0.5):
        self.weights, self.intercepts, self.threshold = weights, intercepts, threshold

    def predict(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """For each window with a word: its line, the likeliest family, that family's probability and the window's hashes."""
        hashes, line, place = grams(text)
        if not len(hashes):
            return np.empty(0, int), np.empty(0, int), np.empty(0), []
        order = np.lexsort((place, line))
        hashes, line, step = hashes[order], line[order], place[order] // STEP
        starts = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (step[1:] != step[:-1])])
        ends = np.r_[starts[1:], len(line)]
        sums = np.add.reduceat(self.weights[(hashes % np.uint64(FEATURES)).astype(np.int64)], starts, axis=0)
        more = np.flatnonzero(line[starts[1:]] == line[starts[:-1]])  # the next step of the same line completes the window
        sums[more] += sums[more + 1]  # the right side is read before any sum changes
        ends[more] = ends[more + 1]
        scores = sums / np.sqrt(ends - starts)[:, None] + self.intercepts
        odds = np.exp(scores - scores.max(1, keepdims=True))
        family, probability = odds.argmax(1), odds.max(1) / odds.sum(1)
        return line[starts], family, probability, [hashes[a:b] if f else None for a, b, f in zip(starts, ends, family, strict=True)]

    def statements(self, text: bytes | None) -> list[tuple[int, str, float, float]]:
        """Confirmed licence statements: line number from 0, family, probability and agreement with a notice."""
        found: dict[tuple[int, str], tuple[float, float]] = {}
        for line, family, probability, own in zip(*self.predict(text), strict=True):
            if family and probability >= self.threshold and (agrees := agreement(own, FAMILIES[family])) >= AGREEMENT:
                at = int(line), FAMILIES[family]
                found[at] = max(found.get(at, (0.0, 0.0)), (float(probability), agrees))
        return [(*at, *values) for at, values in sorted(found.items())]


def training_rows(paragraphs: list[str], seed: int = 7) -> list[tuple[int, str]]:
    """Labelled texts: varied notices of each family, and corpus paragraphs that resemble none."""
    rnd = random.Random(seed)
    words = " ".join(paragraphs).split() or ["text"]
    rows = [(0, p) for p in paragraphs if max(agreement(grams(p.encode())[0], f) for f in NOTICES) < 0.3]
    for family, notices in NOTICES.items():
        for notice in notices:
            for i in range(VARIATIONS):
                kept = [w for w in notice.split() if i < 5 or rnd.random() > 0.07]
                around = [" ".join(rnd.choices(words, k=rnd.choice([0, 0, 3, 12]))) for _ in range(2)]
                rows.append((FAMILIES.index(family), f"{around[0]} {' '.join(kept)} {around[1]}".strip()))
    # Talk about licences that grants none.
    talk = ["the license fee is due every year", "he lost his driving license", "a licensed doctor works under a general public contract", "apache helicopters", "version 2.0 is out"]
    return rows + [(0, f"{t} {' '.join(rnd.choices(words, k=6))}") for t in talk for _ in range(VARIATIONS // 2)]


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Fit and calibrate the classifier.

    At most ``PARAGRAPHS`` lines of the corpus, those with the smallest hashes,
    serve as examples of ordinary text.
    """
    spark = docs.sparkSession
    line = docs.select(F.explode(F.split(F.col(text_col), "\n")).alias("line")).where(F.length("line").between(1, 2000))
    # Only lines below a hash bound are sorted: about twice as many as needed, however large the corpus.
    share = min(1.0, 2 * PARAGRAPHS / max(1, line.agg(F.approx_count_distinct("line")).first()[0]))
    few = line.where(F.xxhash64("line") / 2.0**64 + 0.5 <= share).distinct()
    sample = [r["line"] for r in few.orderBy(F.xxhash64("line"), "line").limit(PARAGRAPHS).collect()]
    rows = training_rows(sample)
    random.Random(1).shuffle(rows)
    held, used = rows[: len(rows) // 5], rows[len(rows) // 5 :]
    data = spark.createDataFrame([(float(label), _vector(text)) for label, text in used], ["label", "features"]).repartition(4)
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(data)
    model = Model(fitted.coefficientMatrix.toArray().T.astype(np.float32), fitted.interceptVector.toArray())
    model.threshold = calibrated(model, held)
    return model


def calibrated(model: Model, held: list[tuple[int, str]]) -> float:
    """The smallest probability from which at most ``ERROR`` of the held-out predictions are wrong, 0.5 at least."""
    found = []
    for label, text in held:
        _, families, probabilities, _ = model.predict(text.replace("\n", " ").encode())
        found += [(float(p), f == label) for f, p in zip(families, probabilities, strict=True) if f]
    found.sort(reverse=True)
    right = np.cumsum([ok for _, ok in found])
    good = [p for i, (p, _) in enumerate(found) if right[i] >= (1 - ERROR) * (i + 1)]
    return max(0.5, min(good, default=1.0))


def scan(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``statements``, an array of (line, family, probability, agreement).

    Null and empty texts have none.  Every line of every text is classified.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES x families numbers, whatever the corpus
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("agreement", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("line", "family", "probability", "agreement"), s, strict=True)) for s in shared.value.statements(text.as_py())]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "statements"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"id {id_type}, statements array<struct<line: int, family: string, probability: double, agreement: double>>").withColumnRenamed("id", id_col)
