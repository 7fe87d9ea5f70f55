"""From raw documents to a token corpus: clean, deduplicate, mix and encode."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm.bpe import encode_documents, read_definition
from tenantflow.llm.language_id import UNKNOWN, fit_languages, predict_languages
from tenantflow.llm.line_dedup import remove_repeated_chunks
from tenantflow.llm.mixing import mix_sources, rated_quality
from tenantflow.llm.ngram_join import group_near_duplicates
from tenantflow.llm.tables import table
from tenantflow.session import shared_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without text or letters go. A missing ``lang`` is filled in."""
    found = predict_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those of which nothing is left go."""
    left = remove_repeated_chunks(docs).where("removed_lines = 0 OR trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")) \
        .select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row`` of its own for each row, the same whenever the files of ``docs`` are read."""
    return docs.withColumn("row", F.monotonically_increasing_id())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of similar ones, one row of it.

    A document without an id comes before all others. Texts without words are in no group and stay.
    """
    rows = numbered(docs)
    first = group_near_duplicates(rows.select(F.struct("doc_id", "row").alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(first.select("doc_id.row"), "row", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row as often as the mix of the sources takes it, with or without a doc_id."""
    rows = numbered(docs)
    mix = mix_sources(rows, rated_quality(table(spark, sf_dir, "labels")), keep=["row"]).where("epochs > 0")
    return rows.join(mix.select("row", F.col("epochs").alias("times")), "row").withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, read_definition())


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
