import random

import pytest

from riskfold.llm import ngramjoin

SCHEMA = "doc_id long, text string, n long"


def brute_force(rows, size, percent):
    """Compare all pairs; (id, set size, smallest id reached)."""
    sets = {}
    for doc, text, _ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {doc: doc for doc in sets}
    for u in sorted(sets):
        for v in sorted(sets):
            common = len(sets[u] & sets[v])
            if u < v and sets[u] and 100 * common >= percent * (len(sets[u]) + len(sets[v]) - common):
                old, new = max(label[u], label[v]), min(label[u], label[v])
                label = {doc: new if of == old else of for doc, of in label.items()}
    return sorted((doc, len(sets[doc]), label[doc]) for doc, _, _ in rows)


def made_up_docs(seed):
    """Families of texts with a few words changed, around the threshold, some with a passage that all share."""
    rng, docs = random.Random(seed), []
    word = lambda: f"W{rng.randrange(4000)}"
    passage = [word() for _ in range(40)]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([1, 3, 5, 30, 80, 200]))] + passage * rng.randrange(2)
        for _ in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = word()
            docs.append(" ".join(text))
    rng.shuffle(docs)
    docs += [docs[0], docs[1].upper(), None, "", " \t\n", passage[0], passage[0] + " ", "long " * 20_000]
    return [(i * 3, text, 0) for i, text in enumerate(docs)]


@pytest.mark.parametrize(("seed", "size", "percent"), [(1, 4, 85), (2, 4, 85), (3, 2, 70)])
def test_join_equals_brute_force(spark, seed, size, percent):
    rows = made_up_docs(seed)
    got = ngramjoin.join_sets(spark.createDataFrame(rows, SCHEMA), size=size, percent=percent, fragments=3)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, size, percent)


def test_empty_table_and_null_id(spark):
    assert ngramjoin.join_sets(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = ngramjoin.join_sets(spark.createDataFrame([(None, "a b c d e", 0), (4, "a b c d e", 0)], SCHEMA)).collect()
    assert {tuple(r) for r in rows} == {(None, 2, None), (4, 2, 4)}


def test_family_around_one_text_meets_few_pairs(spark, monkeypatch):
    """Near copies that link to the text they were made from, but not to each other, aren't compared in all pairs."""
    rng, compared = random.Random(5), []
    base = [f"w{i}" for i in range(150)]
    texts = [list(base) for _ in range(201)]
    for n, text in enumerate(texts[:200]):
        for k in range(2):
            text[rng.randrange(4, 146)] = f"edit{n}x{k}"
    rng.shuffle(texts)
    rows = [(i, " ".join(text), 0) for i, text in enumerate(texts)]
    linked = ngramjoin.linked
    monkeypatch.setattr(ngramjoin, "linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    got = ngramjoin.join_sets(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 4, 85)
    assert sum(compared) < 3 * len(rows)
