"""The corpus operators applied to whole tables.

Each function takes the session and a folder with the tables ``documents``,
``pages`` and ``embeddings`` (one Parquet file or folder each) and returns a
row per document, page or query vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import bpe, licences, lines, mixing, neardup, neighbours, ngramjoin, quality, resampling, sharding, warc, webpages
from riskfold.llm.tables import Workspace
from riskfold.operators.ranks import running_totals
from riskfold.session import new_run_dir

SHARDS = 40

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def remove_boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that over a tenth of their source's documents repeat."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return lines.drop_boilerplate(docs, dropped_col="n_dropped")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality.ledger(table(spark, sf_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality.passes("base")).alias("base_failed"), quality.passes("v2").alias("kept"), "failures")


def weighted_targets(sources: DataFrame) -> DataFrame:
    """Words wanted of each source: half as many again as there are, shared 3 : 1 : 2 over the sources by name.

    Null comes last; no source gives more than twice its words.
    """
    spark = sources.sparkSession
    named = sources.select("source", "words", F.struct(F.col("source").isNull(), "source").alias("place"), F.lit(1).alias("one"))
    numbered = running_totals(named, [], "place", ["one"], f"{new_run_dir(spark, 'targets')}/numbered")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("up_to_one") - 1) % len(WEIGHTS) + 1).cast("int"))
    weighted = Workspace(spark, "targets").store(numbered.select("source", "words", weight.alias("weight")), "weighted")
    return mixing.capped_targets(weighted, 1.5 * (weighted.agg(F.sum("words")).first()[0] or 0), 2.0)


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    mixed = mixing.mix(table(spark, sf_dir, "documents").select("doc_id", "source", "text"), weighted_targets)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return neardup.near_duplicates(table(spark, sf_dir, "documents"))


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    rows = bpe.encode(table(spark, sf_dir, "documents"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and position of every document in forty shards of nearly equal bytes."""
    docs = table(spark, sf_dir, "documents")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    placed = sharding.shard_by_bytes(docs.select("doc_id", "text", crc.alias("text_crc32")), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    texts = webpages.main_texts(table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), F.col("id") % 100 == 0)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as an archived record, read back from the archive."""
    folder = new_run_dir(spark, "archive")
    warc.write(table(spark, sf_dir, "pages"), folder)
    return warc.read(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def find_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence families stated in every document, with the statements found."""
    docs = table(spark, sf_dir, "documents")
    rows = licences.scan(docs, licences.train(docs))
    return rows.select("doc_id", F.array_sort(F.array_distinct("statements.family")).alias("families"), "statements")


def join_alike_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document over links of at least 85 percent common four-word runs."""
    return ngramjoin.join_sets(table(spark, sf_dir, "documents"))


def resample_towards_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of the tenth drawn for its likeness to the benchmark texts."""
    return resampling.resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
