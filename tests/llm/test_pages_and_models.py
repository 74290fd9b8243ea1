"""Web pages, archives, neighbours and licence statements; all inputs are made up for the tests."""

import gzip
import io
import random

import numpy as np
import pytest

from riskfold.llm import licences, neighbours, warc, webpages


def page(i, body):
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><script>var t='</p>';</script></head><body><nav><a href='/{i}'>Menu {i}</a></nav>"
            f"<div class='site'><div class=\"side-bar sidebar\">Side {i}</div>{body}<p class=legal>Terms of use</p></div><footer>&copy; {i}</footer>")


def test_blocks_decode_and_keep_order():
    got = webpages.blocks("<div>A&amp;B <b>c</b>d<br>e&nbsp; f<!-- x --><p>g</p> 1 < 2 <p title='a > b'>h<script>no<p></script>i</div>tail")
    assert [b.text for b in got] == ["A&B cd", "e f", "g", "1 < 2", "h", "i", "tail"]


@pytest.mark.parametrize("html", [
    "<div class='content-sidebar-wrap'><main><article class='post'>{}</article></main><div class=sidebar>Side</div></div>",
    "<div class='content-sidebar-wrap'><article class='post'>{}</article><div id=comments><article class=comment-body>Hi</article></div></div>",
    "<main><article class='post category-social tag-search'>{}</article><div id=comments><article class=comment-body>Hi</article></div></main>",
    "<article class='post category-social'>{}</article><div id=comments><article class=comment-body>Hi</article></div>",
    "<article>{}</article><aside><article>Other</article></aside>",
])
def test_names_do_not_exclude_the_article(html):
    page = html.format("<p>Story</p><div class=share>Share</div><p>ends</p>")
    assert webpages.fill_of_slot(page, None, None) == "Story ends"


def test_main_texts(spark):
    article = "<article><header><h1>Head {0}</h1></header><p>Same line</p><p>Own &eacute; {0}</p><div class='comments'>hi</div><form>f</form></article>"
    rows = [(i, f"http://a.example/{i}", page(i, article.format(i)), "x") for i in range(6)]
    # Without an article element, the slot with most text is found, and lines on all pages are template.
    rows += [(i, f"https://b.example:80/{i}", page(i, f"<div class=story><p>Long story number {i} goes on</p><p>and ends {i}</p></div>"), "x") for i in range(10, 16)]
    rows += [(20, "http://c.example/", "<p>Only page</p>", "x"), (21, None, None, "x"), (22, "", "", "x"), (23, "::", "<" * 3000 + "a", "x")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    got = {r["page_id"]: r["text"] for r in webpages.main_texts(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"Head {i} Same line Own é {i}" for i in range(6))
    assert all(got[i] == f"Long story number {i} goes on and ends {i}" for i in range(10, 16))
    assert (got[20], got[21], got[22], got[23]) == ("Only page", "", "", "<" * 3000 + "a")
    assert webpages.main_texts(docs.limit(0)).count() == 0


def test_templates_decide_without_telling_names(spark, monkeypatch):
    """Made-up pages in three layouts whose notices stand inside the articles, in elements that no name gives away."""
    note = "<div class=x1><p>Prices exclude taxes</p><p>Call us</p></div>"
    layout = ["<article>{0}" + note + "{1}</article>", "<div class=two><main>{0}{1}" + note + "</main></div>",
              "<div class=three><div><p>Our opening hours</p></div><div class=z9>{0}{1}</div></div>"]
    rows = [(i, f"http://h.example/{i}", layout[i % 3].format(f"<h1>Title {i}</h1><p>Always the same</p>" if i % 3 < 2 else f"<p>Title {i}</p>",
                                                            f"<p>Own story number {i} is longer than the rest</p><ul><li>{i}</li></ul>")) for i in range(30)]
    # Copies of one article do not make a template of its table.
    copied = "<article><h1>Copied</h1><p>A text that has many copies</p><table><tr><td>Cell</td></tr></table></article>"
    rows += [(i, f"http://copies.example/{i}", copied) for i in range(40, 48)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r["page_id"]: r["text"] for r in webpages.main_texts(pages).collect()}
    same = lambda i: " Always the same" if i % 3 < 2 else ""
    want = {i: f"Title {i}{same(i)} Own story number {i} is longer than the rest {i}" for i in range(30)}
    assert got == want | {i: "Copied A text that has many copies Cell" for i in range(40, 48)}
    monkeypatch.setattr(webpages, "MIN_PAGES", 1000)
    without = {r["page_id"]: r["text"] for r in webpages.main_texts(pages).collect()}
    assert all("Prices exclude taxes Call us" in without[i] for i in range(30) if i % 3 < 2)


@pytest.mark.parametrize("file_bytes", [1 << 20, 400])
def test_archive_round_trip(spark, tmp_path, file_bytes):
    rows = [(i, f"http://h/{i}", "copy" if i % 3 == 0 else f"page {i} é" * (i % 5), "x") for i in range(40)]
    rows += [(-5, "http://h/n", None, "x"), (None, "bad\r\nurl", "copy", "x"), (90, None, "last " * 50000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string").repartition(4)
    manifest = warc.write(pages, str(tmp_path / "one"), file_bytes=file_bytes, shard_bytes=100_000)
    again = warc.write(pages.repartition(2), str(tmp_path / "two"), file_bytes=file_bytes, shard_bytes=100_000)
    assert manifest == again and sum(f["records"] for f in manifest) == len(rows)
    assert len(manifest) >= (10 if file_bytes == 400 else 2)
    first = {}
    for i, _, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(text or "", i)
    got = {r["page_id"]: r for r in warc.read(spark, str(tmp_path / "one")).collect()}
    assert len(got) == len(rows)
    for i, _, text, _ in rows:
        payload, revisit = (text or "").encode(), first[text or ""] != i
        assert got[i]["payload_bytes"] == len(payload) and got[i]["payload_digest"] == warc.digest(payload)
        assert got[i]["record_type"] == ("revisit" if revisit else "response")
        assert got[i]["refers_to"] == (first[text or ""] if revisit else None)
        assert got[i]["payload"] == (None if revisit else payload)


def test_records_reject_a_cut_archive():
    whole = warc.record(1, "u", b"abc", 3, b"x" * 20, None, "2000-01-01T00:00:00Z")
    assert len(list(warc.records(io.BytesIO(gzip.decompress(warc.gzip_member(whole) * 2))))) == 2
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(whole[:-3])))


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write(pages, str(tmp_path / "none")) == []
    assert warc.read(spark, str(tmp_path / "none")).count() == 0


def test_neighbours_reach_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 900)
    rnd = np.random.default_rng(5)
    vectors = rnd.standard_normal((2000, 24)).astype(np.float32)
    vectors[::4] = vectors[0]  # a vector that a quarter of the rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(df, neighbours.F.col("id") % 100 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    assert set(got) == set(range(0, 2000, 100))
    exact, hits = vectors.astype(float), 0
    for q, found in got.items():
        distances = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(2000), distances)) if i != q][:10]
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert all(s == pytest.approx(distances[i]) for _, s, i in found) and [x[1:] for x in sorted(found)] == sorted(x[1:] for x in found)
        hits += len(set(want) & {i for _, _, i in found})
    assert hits >= 0.9 * 10 * len(got)


def test_few_vectors_return_all(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 4.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in neighbours.nearest(df, neighbours.F.col("id") == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert neighbours.nearest(df.limit(0), neighbours.F.col("id") == 0).count() == 0


def test_licence_statements_on_held_out_texts(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choice("aeiounrst") for _ in range(rnd.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    stated = {"MIT": "Released under the MIT license.", "GPL": "Licensed under the GNU General Public License, version 3", "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
              "Apache-2.0": "licensed under the Apache License, version 2.0"}
    rows = [(i, f"{text(60)}\n{text(rnd.choice([0, 5]))} {notice} {text(rnd.choice([0, 200]))}\n{text(9)}", family)
            for i, (family, notice) in enumerate(list(stated.items()) * 10)]
    rows += [(i, f"{text(80)}\nthe license was lost by the public {text(30)}", None) for i in range(100, 160)] + [(200, None, None), (201, "", None), (202, "\n \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, statements string")
    model = licences.train(docs)
    got = {r["doc_id"]: [s["family"] for s in r["statements"]] for r in licences.scan(docs, model).collect()}
    right = sum(got[i] == ([family] if family else []) for i, _, family in rows)
    assert len(got) == len(rows) and right >= 0.97 * len(rows)
    assert model.statements(f"{text(9)}\n{stated['MIT']}".encode())[0][:2] == (1, "MIT")
