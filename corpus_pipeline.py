"""A training-corpus pipeline: from raw documents to tokens.

``STAGES`` names the stages in order.  Each takes the session, the documents
that its predecessor kept and the folder of the input tables, and returns a
table; all but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import bpe, lines, mixing, neardup, quality
from riskfold.llm.queries import table, weighted_targets
from riskfold.llm.tables import Workspace, free_names


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that a source repeats all over."""
    return lines.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    mixed = mixing.mix(docs, weighted_targets)
    (copy,) = free_names(mixed, "copy")
    return mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: one row of token ids for each document taken."""
    return bpe.encode(docs).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage is stored and read again before the next."""
    space, docs = Workspace(spark, "pipeline"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, sf_dir), name)
    return docs
