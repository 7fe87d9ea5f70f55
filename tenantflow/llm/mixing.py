"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.llm.tables import table
from tenantflow.operators.ranking import running_total

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
#: Sampling weight of documents that were rated good, were rated poor, or have no rating.
GOOD, POOR, UNRATED = 2.0, 0.5, 1.0


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order, null last, get the weights in turn and share
    as many words as the corpus has. A source gives at most ``most_epochs``
    times its words; what it cannot give is shared by weight among the others.
    With limits c and weights w that is min(c, level * w) for one common level.
    Filling the sources in the order of c / w, the level is the largest of the
    values that each one gives when all before it are full.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("source_no", F.row_number().over(order) - 1).withColumn("w", w) \
        .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
    full = Window.orderBy(F.col("most") / F.col("w"), "source_no")
    before = F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("w").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    return sources.withColumn("target", F.least("most", F.max("level").over(everything) * F.col("w"))) \
        .select("source", "source_no", "source_size", "target")


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, epochs, taken``.

    ``quality`` has ``doc_id`` and a positive ``weight``. A target is met by
    complete epochs over the source and then by documents in the order of
    -ln(u) / weight, u being a hash of the id, until the rest is used up; the
    last document is taken if at least half of it fits. The hash makes reruns
    agree. Empty and null texts have size 0 and add nothing. Documents without
    a known weight, or with a null or non-positive one, have weight 1. Rows
    repeated in ``docs`` count as often as they occur. Columns of ``docs``
    named in ``keep`` stay with their rows.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), *keep)
    targets = source_targets(sized, weights, most_epochs)
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        rated = quality.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("weight").alias("weight"))
        sized = sized.join(rated, "doc_id", "left") \
            .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0))
    share = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2 ** 52)) + 1) / F.lit(2.0 ** 52 + 1)
    keyed = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source) \
        .select("doc_id", "size", "source_no", "source_size", "target", (-F.log(share) / F.col("weight")).alias("key"), *keep)
    summed = running_total(keyed, ["source_no"], ["key", "doc_id", "size", *keep], "size", "upto")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))).otherwise(0)
    left = F.col("target") - F.col("whole") * F.col("source_size")
    return summed.withColumn("whole", whole) \
        .withColumn("epochs", F.col("whole") + F.when((F.col("whole") < most_epochs) & (F.col("size") > 0)
                                                      & (F.col("upto") - F.col("size") / 2 <= left), 1).otherwise(0)) \
        .select("doc_id", "size", "source_size", "target", F.col("epochs").cast("int").alias("epochs"),
                (F.col("epochs") * F.col("size")).cast("bigint").alias("taken"), *keep)


def rated_quality(labels: DataFrame) -> DataFrame:
    """Sampling weights from the ratings 0 and 1 in ``labels``."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR)
                         .otherwise(UNRATED).alias("weight"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, better rated ones first."""
    return mix_sources(table(spark, folder, "documents"), rated_quality(table(spark, folder, "labels")))
