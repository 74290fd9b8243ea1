import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from riskfold.llm import resampling

DOCS = [(i, f"The {'loan' if i % 3 else 'cat'} number{i % 11} was Paid é-{i} on time " * (1 + i % 6), "x") for i in range(200)]
DOCS += [(200, None, "x"), (201, "", "x"), (202, " \n?!", "x"), (203, "word " * 30_000, "x"), (7, DOCS[7][1], "x"), (None, "loan " * 25, "x")]
TARGET = [("A loan was paid on time.",), ("Loan, paid!",), (None,)]


def grams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, longest, buckets, percent):
    bucket = lambda gram: crc32(gram.encode()) % buckets
    s = Counter(bucket(g) for _, text, _ in docs for g in grams(text, longest)[1])
    t = Counter(bucket(g) for (text,) in target for g in grams(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc, text, _ in docs:
        n, found = grams(text, longest)
        weight = sum(gain[bucket(g)] for g in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([n, doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    enough = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1] or -1))
    ranks = {id(r): i + 1 for i, r in enumerate(enough[: len(enough) * percent // 100])}
    return sorted(((*r[1:], ranks.get(id(r))) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    docs, target = spark.createDataFrame(DOCS, "doc_id long, text string, score string"), spark.createDataFrame(TARGET, "text string")
    got = resampling.resample(docs, target, percent=30, longest=longest, buckets=500)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(DOCS, TARGET, longest, 500, 30)


def test_batches_do_not_change_the_result(monkeypatch):
    texts = [b"one two", b"", b"three", b"four \0 five six"]
    whole = resampling.hashed_ngrams(texts, 2)
    alone = [resampling.hashed_ngrams([text], 2) for text in texts]
    assert sorted(zip(whole[0].tolist(), whole[1].tolist())) == sorted((i, b) for i, one in enumerate(alone) for b in one[1].tolist())
    assert whole[2].tolist() == [2, 0, 1, 3]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "word " * 20)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).collect()] == [1]
