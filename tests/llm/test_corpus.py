"""Corpus operators against brute-force versions on small texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from riskfold.llm import bpe, lines, mixing, neardup, quality, queries, sharding

SPACE = " \t\n\v\f\r"
DOCS = "doc_id long, text string, source string, node string, key string, size string, `class` string"


def split_words(text):
    for c in SPACE:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def made_docs(n=120, seed=5):
    """Random texts with copies, edited copies, repeated lines and odd values."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    texts = []
    for i in range(n):
        if i % 3 == 0 or not texts:
            words = [rnd.choice(vocabulary) for _ in range(rnd.randint(1, 120))]
        else:
            words = (rnd.choice(texts[-8:]) or "x").split(" ")
            for _ in range(rnd.randint(0, 3)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one two", "ONE two", "a b c", "long " + "word " * 3000, "x" * 20000]
    return [(i, t, [None, "a", "b", "B"][i % 4], "n", "k", "s", "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), DOCS).repartition(5).cache()


def shingles(text):
    words = split_words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(docs):
    got = {r[0]: tuple(r)[1:] for r in neardup.near_duplicates(docs).collect()}
    assert got == brute_components(made_docs())
    assert sum(not kept for _, _, kept in got.values()) > 20


def test_large_nodes_branch_and_are_dealt_out(docs, monkeypatch):
    monkeypatch.setattr(neardup, "SMALL", 500)
    monkeypatch.setattr(neardup, "LAST_LEVEL", 4)
    got = {r[0]: tuple(r)[1:] for r in neardup.near_duplicates(docs).collect()}
    assert got == brute_components(made_docs())


def test_linked_pairs_in_a_large_family_just_below_the_threshold(spark, monkeypatch):
    """Pages of one made-up form are 0.7 alike and not linked; every second one has a linked partner."""
    monkeypatch.setattr(neardup, "SMALL", 1500)
    monkeypatch.setattr(neardup, "LAST_LEVEL", 2)
    form = " ".join(f"form{i}" for i in range(124))
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    rows = [(i, f"{form} {own(i // 2, 14)} {own(1000 + i, 12 + i % 3)}") for i in range(160)]
    rows += [(1000 + i, f"{form} {own(5000, 26)} {own(6000 + i, 1)}") for i in range(60)]  # near copies of one page
    rows += [(2000 + i, own(9000, 2000) + f" end{i}") for i in range(2)]  # two texts that together are always large
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = brute_components(rows)
    assert len({label for _, label, _ in want.values()}) == 82
    assert {r[0]: tuple(r)[1:] for r in neardup.near_duplicates(docs).collect()} == want


def test_near_duplicates_of_odd_tables(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c  d e f")], "doc_id long, text string")
    got = Counter(tuple(r) for r in neardup.near_duplicates(rows).collect())
    assert got == {(None, 2, None, True): 1, (1, 2, 1, True): 2, (2, 2, 1, False): 1}
    assert sorted(r[0] or 0 for r in neardup.drop_near_duplicates(rows).collect()) == [0, 1, 1]


def brute_measures(text):
    text = text or ""
    words = split_words(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 5)}
    lines_ = [line for line in text.split("\n") if split_words(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines_) - len(set(lines_)), len(repeated))


def test_quality_measures_match_plain_python(docs):
    rows = {r["doc_id"]: tuple(r)[1:6] for r in quality.ledger(docs).collect()}
    assert rows == {r[0]: brute_measures(r[1]) for r in made_docs()}
    text = "a b c d e x\na b c d e y\n\n# z|\r\n# z|\r\n"
    assert quality.measure(text.encode())[:5] == brute_measures(text)


def test_policies_and_ablations_agree_with_the_ledger(docs):
    rows = quality.ledger(docs).cache()
    kept = {r["doc_id"] for r in rows.where(quality.passes("v2")).collect()}
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == kept
    assert quality.keep_good(docs).columns == docs.columns
    table = {r["rule"]: r for r in quality.ablations(rows, "v2").collect()}
    for rule in quality.RULES:
        bit = quality.mask([rule])
        failures = [r["failures"] for r in rows.collect()]
        assert table[rule]["failed"] == sum(f & bit > 0 for f in failures)
        assert table[rule]["only"] == sum(f == bit for f in failures)


def test_boilerplate_lines_go_only_where_they_are_frequent(spark):
    rows = [(i, f"menu\nbody {i}\n  menu ", "a") for i in range(8)] + [(i, f"menu\nstory {i}" if i < 90 else f"text {i}", "b") for i in range(86, 150)]
    rows += [(200 + i, "copied text\nof a page", "c") for i in range(9)] + [(300, None, None), (301, "", None), (302, "menu", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, lines string")
    got = {r["doc_id"]: r for r in lines.drop_boilerplate(docs, dropped_col="n").collect()}
    for i, text, source in rows:
        assert got[i]["text"] == (f"body {i}" if source == "a" else text)
        assert got[i]["n"] == (2 if source == "a" else 0)
    assert lines.drop_boilerplate(docs).columns == docs.columns
    assert lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_near_copies_keep_their_passages(spark):
    """A third of a made-up source are edited copies of one page; menus go from these and from all other pages."""
    menu, legal = "home news about", "a legal notice that is longer than many other lines of the pages on this site"
    page = [f"copied passage number {j} with some more words in it" for j in range(8)]
    rows = [(i, "\n".join([menu, *page[: i % 8], f"edited line {i}", *page[i % 8 + 1 :], legal])) for i in range(40)]
    rows += [(i, f"{menu}\nstory {i} is told here at some length\n" + ("sport results cups\n" if i % 3 else "") + f"and it ends {i}\n{legal}") for i in range(40, 120)]
    docs = spark.createDataFrame([(i, text, "site") for i, text in rows], "doc_id long, text string, source string").repartition(4)
    got = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate(docs).collect()}
    assert got == {i: "\n".join(line for line in text.split("\n") if line not in (menu, legal, "sport results cups")) for i, text in rows}


def test_mix_meets_targets_with_whole_copies(spark):
    rnd = random.Random(3)
    rows = [(i, "w " * int(rnd.paretovariate(0.9) * 5 % 4000), [None, "a", "b", "c"][min(3, i % 7)], "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "a", "x")], "doc_id long, text string, source string, size string")

    def targets(sources):
        words = dict(sources.collect())
        assert words == dict(Counter({s: sum(len(t) // 2 for _, t, s_, _ in rows if s_ == s) for s in (None, "a", "b", "c")}))
        wanted = {None: 0.3 * words[None], "a": 2.0 * words["a"], "b": 1.37 * words["b"], "c": 0.0}
        return spark.createDataFrame([(s, words[s], wanted[s]) for s in words], "source string, words long, target double")

    got = mixing.mix(docs, targets).collect()
    assert len(got) == 3001
    taken, want = defaultdict(int), {}
    for r in got:
        assert r["copies"] in (0, 1, 2)
        taken[r["source"]] += r["copies"] * r["size"]
        want[r["source"]] = r["target"]
    for s, target in want.items():
        assert abs(taken[s] - target) <= max(10, 0.002 * target)
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix(docs.repartition(3), targets).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in got}


def test_capped_targets_share_the_excess_again(spark):
    def shares(words, weights, total):
        sources = spark.createDataFrame(list(zip(range(len(words)), words, weights, strict=True)), "source int, words long, weight int")
        return [r["target"] for r in mixing.capped_targets(sources, total, 2.0).orderBy("source").collect()]

    assert shares([10, 100, 100], [3, 1, 2], 300) == pytest.approx([20, 280 / 3, 560 / 3])
    assert shares([10, 10], [1, 1], 100) == [20, 20]
    assert shares([], [], 0) == []


def test_mix_of_very_many_sources(spark, tmp_path):
    """Fifty thousand made-up sources, one of them with a third of all documents, through the table query and the pipeline's stage."""
    name = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50_021 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 50_000))
    docs = spark.range(150_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"), name.alias("source"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.mix_sources(spark, str(tmp_path)).select("source", "size", "source_size", "target", "taken").toPandas()
    assert len(rows) == 150_000 and (rows["taken"] <= 2 * rows["size"]).all()
    sums = rows.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert len(sums) > 33_000 and (sums["size"] == sums["source_size"]).all()
    assert sums["target"].sum() == pytest.approx(1.5 * sums["size"].sum())
    names = sorted(sums.index, key=lambda s: (not isinstance(s, str), str(s)))
    weights = pd.Series([(3, 1, 2)[i % 3] for i in range(len(names))], names)
    level = (sums["target"] / weights)[sums["target"] < 2 * sums["size"] - 1e-6]
    assert level.min() == pytest.approx(level.max())  # whoever is below the cap has a share in proportion to the weight
    assert ((sums["taken"] - sums["target"]).abs() <= (0.002 * sums["target"]).clip(lower=6)).all()
    staged = corpus_pipeline.mix_sources(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert staged.columns == docs.columns and staged.select(F.sum(mixing.words_in())).first()[0] == sums["taken"].sum()


def test_balance_with_two_constraints(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 300), ("b", "x", 200), ("b", "y", 50)], "s string, l string, words long")
    found = mixing.balance(cells, "words", {"s": {"a": 500.0, "b": 200.0}, "l": {"x": 350.0, "y": 350.0}})
    import math
    sums = Counter()
    for s, lang, n in cells.collect():
        expected = n * 2 / (1 + math.exp(-found["s"][s] - found["l"][lang]))
        sums[s] += expected
        sums[lang] += expected
    assert sums == pytest.approx({"a": 500, "b": 200, "x": 350, "y": 350}, rel=1e-4)


def test_tokens_equal_those_of_the_merge_procedure(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    merges = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in made_docs()}
    for row in bpe.encode(docs).collect():
        assert row["ids"] == merges.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["decoded"]).decode() == texts[row["doc_id"]]
    encoder, rnd = bpe.Encoder(ranks), random.Random(2)
    for _ in range(3000):
        text = "".join(rnd.choice("aabbcdehi thesrn'  \n\tÄß019!☃日🙂") for _ in range(rnd.randint(0, 40)))
        assert encoder.encode(text) == merges.encode_ordinary(text)


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_have_equal_bytes_and_gapless_slots(spark, shards):
    rnd = random.Random(4)
    rows = [(i, "same text" if i % 3 == 0 else "t" * rnd.randint(0, 200), "x") for i in range(6000)] + [(None, None, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    got = sharding.shard_by_bytes(docs, shards).collect()
    assert len(got) == len(rows)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        assert r["size"] == 16 + len(r["text"] or "")
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / shards + 500
    assert sharding.shard_by_bytes(docs.limit(0), shards).count() == 0
