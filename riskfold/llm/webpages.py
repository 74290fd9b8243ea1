"""Main text of web pages by deduction of each host's template.

A page is a sequence of tokens: its containers, told apart by their path in the
page, and the text blocks in them.  Over the pages of one host, tokens with the
same occurrence vector (how often each page has them) come from the same piece
of the template and form an equivalence class.  Classes that are large and
frequent enough and lie inside one another make up the template; what it leaves
open are slots.  The slot that holds the article is extracted from every page.

Pages of a host whose text lies mostly in the same container share a layout, and
each layout gets a template of its own.  Inside an article whole containers are
tokens: a notice that the articles repeat is template, while headings and
paragraphs that stand in the article itself are its text, repeated or not.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace

#: A class belongs to a template if it has this many tokens and fills this share of at least so many pages of a layout.
MIN_TOKENS, MIN_SHARE, MIN_PAGES = 2, 0.5, 4

#: Different texts that the pages with a token must have besides it, or they are copies of one page.
MIN_OTHERS = 3

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?/][^>]*>""", re.S)
_NAME = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not text of the page.
NO_TEXT = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "select", "option", "button", "object"}

#: Elements that don't interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements that can hold blocks and give a block its path.
CONTAINERS = set("html body article main section div nav header footer aside form ul ol dl table figure details fieldset dialog menu".split())

#: Elements, and words in class, id or role, that mark what surrounds an article.
AROUND = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
AROUND_NAMES = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)\b(?:ad|advert|advertisement|advertising|banner|breadcrumb|comment|consent|cookie|disqus|footer|login|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo|related|reply|respond|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget)s?\b", re.I)


#: Marks that an element of ``AROUND`` counts for; names count one each.
BY_ELEMENT = 1 << 20


class Block(NamedTuple):
    """A line of text with the path of its container and whether that only surrounds the article.

    ``within`` has the number and path of each container that holds the line inside its article or main element.
    """

    path: str
    around: bool
    text: str
    within: tuple[tuple[int, str], ...] = ()


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, entities decoded and white space made single spaces.

    Names of the containers around the main element, or around the articles with
    the fewest marks if there is none, do not make it surroundings.
    """
    # Open containers: name, path, marks as surroundings, the outermost main or article element with the marks around it,
    # and the containers inside the innermost one.
    out, open_, parts, at = [], [("", "", 0, None, ())], [], 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            out.append((*open_[-1][1:], text))
        parts.clear()

    while tag := _TAG.search(page, at):
        parts.append(html.unescape(page[at : tag.start()]))
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        end_block()
        if tag[1]:
            if name in CONTAINERS and any(name == x[0] for x in open_):
                while open_.pop()[0] != name:
                    pass
        elif name in NO_TEXT:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in CONTAINERS and not tag[3].endswith("/"):
            _, path, marks, outermost, within = open_[-1]
            named = [" ".join(filter(None, x)) for x in _NAME.findall(tag[3])]
            inside = re.search(r"/(article|main)\b", path)
            if name in AROUND and not (name == "header" and inside):
                marks += BY_ELEMENT
            elif name not in ("html", "body", "main") and not (name == "article" and role(path) < 2):  # an article's names tell its topics
                marks += any(map(AROUND_NAMES.search, named))
            if name in ("article", "main") and not outermost:
                outermost = name, marks
            path += f"/{name}" + (f".{named[0].split()[0]}" if named and named[0].split() else "")
            within = () if name in ("article", "main") or not outermost else (*within, (at, path))
            open_.append((name, path, marks, outermost, within))
    parts.append(html.unescape(page[at:]))
    end_block()
    held = {outermost for _, _, outermost, _, _ in out if outermost and outermost[1] < BY_ELEMENT}
    main = {x for x in held if x[0] == "main"}
    free = main or {min(held, key=lambda x: x[1])} if held else set()
    return [Block(path, marks > (outermost[1] if outermost in free else 0), text, within)
            for path, marks, outermost, within, text in out]


def role(path: str) -> int:
    """2 inside an article, 1 inside the main element, else 0."""
    names = {step.partition(".")[0] for step in path.split("/")}
    return 2 if "article" in names else 1 if "main" in names else 0


def article_slot(sizes: dict[str, int]) -> str:
    """The container that holds the article, given the characters of slot text in each container.

    An article element wins over a main element, and that over other
    containers; among equals the outermost one with the most text below it.
    """
    best = max(map(role, sizes), default=0)
    below: Counter = Counter()
    for path, n in sizes.items():
        if role(path) == best:
            steps = path.split("/")
            for i in range(2, len(steps) + 1):
                if role("/".join(steps[:i])) == best:
                    below["/".join(steps[:i])] += n
    if not below:
        return ""
    most = max(below.values())
    if best == 0:  # the innermost container that still has nearly all of the text
        return max((p for p, n in below.items() if n >= 0.9 * most), key=lambda p: (p.count("/"), below[p], p))
    return min((p for p, n in below.items() if n == most), key=lambda p: (p.count("/"), p))


def deduce_template(tokens: pd.DataFrame) -> tuple[str, list[int]]:
    """The article's slot and the constant texts of one layout, from its frequent tokens.

    Tokens have a ``path``, a ``text`` hash (0 for the container itself), their
    occurrence vector as a ``vector`` hash, the characters ``n`` of text that
    they cover, and ``around``.
    """
    sizes = tokens.groupby("vector")["path"].transform("size")
    valid = tokens[sizes >= MIN_TOKENS]
    # A class is nested in the template if the containers around its tokens are in the template too.
    containers = set(valid.loc[valid["text"] == 0, "path"])
    nested = valid[[all(path[:i] in containers for i, c in enumerate(path) if c == "/" and i) for path in valid["path"]]]
    constant = nested[nested["text"] != 0]
    slots = nested[(nested["text"] == 0) & ~nested["around"]].set_index("path")["n"].sub(
        constant.groupby("path")["n"].sum(), fill_value=0)
    return article_slot({p: int(n) for p, n in slots.items() if n > 0}), sorted(constant["text"].tolist())


def _hash(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode(errors="replace"), digest_size=8).digest(), "big", signed=True) or 1


def text_tokens(page: list[Block]) -> tuple[list[list[int]], dict[tuple[str, int], list[int]], Counter]:
    """The hashes of the text tokens that each block is part of, and the blocks and the number of each token ``(path, hash)``.

    Outside articles every block is a token.  Inside, a container with all its text is one.
    """
    of_block: list[list[int]] = [[] for _ in page]
    blocks_of: dict[tuple[str, int], list[int]] = defaultdict(list)
    held: dict[tuple[int, str], list[int]] = defaultdict(list)
    times: Counter = Counter()
    for i, block in enumerate(page):
        for container in block.within:
            held[container].append(i)
        if not role(block.path):
            held[-i - 1, block.path].append(i)
    for (_, path), own in held.items():
        token = path, _hash(path, *(page[i].text for i in own))
        blocks_of[token] += own
        times[token] += 1
        for i in own:
            of_block[i].append(token[1])
    return of_block, blocks_of, times


def parse(page: str | None) -> dict:
    """A page's ``layout``, its ``blocks`` that may belong to the article, and its ``tokens``."""
    found = blocks(page or "")
    of_block, blocks_of, times = text_tokens(found)
    sizes, below, around = Counter(), Counter(), {("", 0): False}
    for block in found:
        if not block.around:
            sizes[block.path] += len(block.text)
        below[block.path, 0] += len(block.text)
        for i, c in enumerate(block.path + "/"):
            if c == "/":
                token = block.path[:i], 0
                around[token] = block.around and token[0] == block.path or around.get(token, False)
    for token, own in blocks_of.items():
        around[token], below[token] = all(found[i].around for i in own), sum(len(found[i].text) for i in own)
    # The longest texts tell whether two pages with a token are copies; a token's own text can't.
    longest = sorted((i for i, b in enumerate(found) if not b.around), key=lambda i: (-len(found[i].text), i))
    marks = [_hash(found[i].text) & 63 for i in longest[:20]]
    rows = []
    for token in around:
        own = set(blocks_of.get(token, ()))
        others = [m for i, m in zip(longest, marks, strict=False) if i not in own][:2] + [None, None]
        rows.append({"path": token[0], "text": token[1], "times": times[token] or 1, "n": below[token], "around": around[token],
                     "first": others[0], "second": others[1]})
    return {"layout": min(sizes, key=lambda p: (-sizes[p], p), default=""), "tokens": rows,
            "blocks": [{"path": b.path, "text": b.text, "tokens": t} for b, t in zip(found, of_block, strict=True) if not b.around]}


BLOCKS = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("tokens", pa.list_(pa.int64()))]))
TOKENS = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("times", pa.int64()), ("n", pa.int64()), ("around", pa.bool_()),
                             ("first", pa.int32()), ("second", pa.int32())]))
PARSED = ("layout string, blocks array<struct<path: string, text: string, tokens: array<long>>>, "
          "tokens array<struct<path: string, text: long, times: long, n: long, around: boolean, first: int, second: int>>")


def templates(pages: DataFrame) -> DataFrame:
    """Per layout with enough pages: ``host``, ``layout``, ``slot`` and ``constants``, from parsed pages.

    Only tokens on at least half of a layout's pages are gathered, which are at
    most twice as many as an average page has.
    """
    bits = lambda mark: F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(mark))))
    found = (pages.select("host", "layout", "page", F.inline("tokens")).groupBy("host", "layout", "path", "text")
             .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("page", "times").cast("decimal(20)")).cast("string").alias("vector"),
                  F.sum("n").alias("n"), F.max("around").alias("around"), F.greatest(bits("first"), bits("second")).alias("others")))
    found = Workspace(pages.sparkSession, "templates").store(found.where(f"pages >= {MIN_PAGES} AND (text = 0 OR others >= {MIN_OTHERS})"), "tokens")
    totals = found.where("path = ''").select("host", "layout", F.col("pages").alias("all"))
    frequent = found.join(totals, ["host", "layout"]).where((F.col("pages") >= MIN_SHARE * F.col("all")) & (F.col("path") != ""))

    def deduce(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        slot, constants = deduce_template(part)
        return pd.DataFrame({"host": [key[0]], "layout": [key[1]], "slot": [slot], "constants": [constants]})

    return frequent.groupBy("host", "layout").applyInPandas(deduce, "host string, layout string, slot string, constants array<long>")


def fill_of_slot(page: str | None, slot: str | None, constants: list[int] | None) -> str:
    """The text in the article's slot of a page, without constant texts of the template."""
    return fill(parse(page)["blocks"], slot, constants)


def fill(own: list[dict], slot: str | None, constants: list[int] | None) -> str:
    """The text in the article's slot, from the parsed blocks of a page.

    A page that lacks the slot, or whose layout has no template, is its own
    template: all its texts are slots.
    """
    known = set(constants or ())
    own = [b for b in own if known.isdisjoint(b["tokens"])]
    inside = lambda path: [b["text"] for b in own if b["path"] == path or b["path"].startswith(f"{path}/")]
    texts = inside(slot) if slot else []
    if not texts:
        sizes: Counter = Counter()
        for b in own:
            sizes[b["path"]] += len(b["text"])
        texts = inside(article_slot(sizes))
    return " ".join(texts)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, its url and ``text``, the article, empty if there is none.

    Null html counts as empty and null urls as one host.  Headings and
    paragraphs of an article are kept, even if other pages repeat them; a
    container inside it goes if most pages of the layout have it with the same
    text.  Pages that are copies of one another make no template.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.xxhash64(id_col, url_col).alias("page"),
                        F.col(html_col).alias("html"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [parse(page.as_py()) for page in part.column("html")]
                columns = [pa.array([f[name] for f in found], kind) for name, kind in (("layout", pa.string()), ("blocks", BLOCKS), ("tokens", TOKENS))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in KEYS), *columns], [*KEYS, "layout", "blocks", "tokens"])

    kind, space = rows.schema["id"].dataType.simpleString(), Workspace(pages.sparkSession, "pages")
    stored = space.store(rows.mapInArrow(parsed, f"id {kind}, url string, host string, page long, {PARSED}"), "parsed")
    joined = stored.join(space.store(templates(stored), "templates"), ["host", "layout"], "left").select("id", "url", "blocks", "slot", "constants")

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [fill(*(value.as_py() for value in row)) for row in zip(*(batch.column(c) for c in ("blocks", "slot", "constants")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return joined.mapInArrow(filled, f"id {kind}, url string, text string").toDF(id_col, url_col, "text")


#: Columns that parsing passes on.
KEYS = ["id", "url", "host", "page"]
