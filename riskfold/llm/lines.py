"""Removal of lines that most pages of a site repeat.

Within each site, a line's frequency is the number of pages that contain it
divided by the number of the site's pages.  Lines above a boilerplate ratio
are dropped from that site's pages only.

Copies of a page count once, edited ones too, so that what they share isn't
taken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tables import Workspace, free_names


#: Lines on more than this share of a site's pages are boilerplate without a look at copies.
EVERYWHERE = 0.7


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      max_ratio: float = 0.1, min_pages: int = 5) -> DataFrame:
    """Per site with boilerplate: ``site`` and ``lines``, the hashes of its boilerplate lines.

    Pages with equal texts count once.  So do edited copies: pages whose text,
    apart from lines found everywhere, consists for the most part of frequent
    lines, and whose longest one of these is the same.  A site's list is short
    whatever its size: a page has few lines, and each listed line fills
    ``max_ratio`` of the pages.  Lines are compared trimmed; blank ones never
    count.  Null sites form one site.
    """
    space = Workspace(docs.sparkSession, "lines")
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    # One row per distinct page of a site: the lengths and hashes of its lines, not the text, are shuffled.
    distinct = space.store(pages.select("site", F.xxhash64("text").alias("page"), _lines("text").alias("lines"))
                           .groupBy("site", "page").agg(F.any_value("lines").alias("lines")), "pages")
    frequent = _frequent(distinct.select("site", "page", F.col("lines.line").alias("lines")), F.count(F.lit(1)), max_ratio, min_pages)
    frequent = space.store(frequent.groupBy("site").agg(
        F.collect_list(F.when(F.col("n") > EVERYWHERE * F.col("pages"), F.col("line"))).alias("everywhere"),
        F.collect_list(F.when(F.col("n") <= EVERYWHERE * F.col("pages"), F.col("line"))).alias("often")), "frequent")
    of = frequent.select(F.col("site").alias("of"), "everywhere", "often").where(F.size("often") > 0)
    length = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["length"])
    own = distinct.join(of, F.col("site").eqNullSafe(F.col("of"))).select(
        "site", "page", "often", F.filter("lines", lambda line: ~F.array_contains("everywhere", line["line"])).alias("own"))
    shared = own.select("site", "page", "own", F.filter("own", lambda line: F.array_contains("often", line["line"])).alias("shared"))
    is_copy = (F.size("shared") > 0) & (2 * length(F.col("shared")) > length(F.col("own")))
    families = shared.select("site", F.when(is_copy, F.array_max("shared")["line"]).otherwise(F.col("page")).alias("page"),
                             F.col("shared.line").alias("lines"))
    still = _frequent(families, F.count_distinct("page"), max_ratio, min_pages)
    return frequent.select("site", F.explode("everywhere").alias("line")).unionByName(still.select("site", "line")).groupBy("site").agg(
        F.collect_list("line").alias("lines"))


def _frequent(pages: DataFrame, count: F.Column, max_ratio: float, min_pages: int) -> DataFrame:
    """The lines above the ratio with ``n``, their count, and ``pages``, that of their site."""
    # The count of each site travels as a line of its own (null), so one pass gives both counts.
    counts = (pages.select("site", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
              .groupBy("site", "line").agg(count.alias("n")))
    totals = counts.where("line IS NULL").select(F.col("site").alias("of"), F.col("n").alias("pages"))
    return (counts.where(F.col("line").isNotNull() & (F.col("n") >= min_pages))
            .join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("n") > F.lit(max_ratio) * F.col("pages")).drop("of"))


def _lines(text: str) -> F.Column:
    """Length and hash of each different line."""
    lines = F.transform(F.split(F.col(text), "\n"), lambda line: F.trim(line))
    return F.array_distinct(F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.struct(
        F.length(line).alias("length"), F.xxhash64(line).alias("line"))))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     max_ratio: float = 0.1, min_pages: int = 5, dropped_col: str | None = None) -> DataFrame:
    """All documents, their texts without the boilerplate lines of their site.

    Every row and column is kept; a text may become empty, a null one stays
    null, and texts without boilerplate are unchanged.  ``dropped_col`` names
    an extra column for the number of lines dropped.
    """
    site, lines, kept, before = free_names(docs, "site", "lines", "kept", "before")
    # Stored, the short list has a known size, and the texts stay where they are unless it is long.
    found = Workspace(docs.sparkSession, "lines").store(boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages), "found").select(
        F.col("site").alias(site), F.col("lines").alias(lines))
    joined = docs.join(found, F.col(site_col).eqNullSafe(F.col(site)), "left")
    all_lines = F.split(F.col(text_col), "\n")
    rest = F.filter(all_lines, lambda line: ~F.array_contains(F.col(lines), F.xxhash64(F.trim(line))))
    has_any = F.col(lines).isNotNull() & F.col(text_col).isNotNull()
    joined = joined.withColumn(kept, F.when(has_any, rest)).withColumn(before, F.when(has_any, F.size(all_lines)))
    text = F.when(F.col(kept).isNull(), F.col(text_col)).otherwise(F.array_join(F.col(kept), "\n"))
    out = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if dropped_col:
        out.append(F.coalesce(F.col(before) - F.size(kept), F.lit(0)).cast("long").alias(dropped_col))
    return joined.select(*out)
