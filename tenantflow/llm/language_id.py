"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tenantflow.llm.tables import byte_views, table

BUCKETS = 1 << 13
UNKNOWN = "und"
#: Bytes of a text that are turned into n-grams at once.
PIECE = 1 << 20


def ngram_buckets(text: np.ndarray) -> Iterator[np.ndarray]:
    """Hash buckets of the byte n-grams of length 2 and 3, ASCII letters in lower case."""
    for at in range(0, max(len(text) - 1, 0), PIECE):
        b = text[at:at + PIECE + 2].astype(np.uint32)
        b += ((b >= 65) & (b <= 90)) * np.uint32(32)
        pairs = (b[:-1] << np.uint32(8) | b[1:])[:PIECE]
        triples = ((pairs[:len(b) - 2] << np.uint32(8) | b[2:]) + np.uint32(1 << 24))[:PIECE]
        for codes in (pairs, triples):
            yield (codes * np.uint32(2654435761)) >> np.uint32(32 - 13)


def codewords(languages: int) -> np.ndarray:
    """A word of +1 and -1 for each language; any two differ in about half of the bits.

    Up to six languages get all distinct splits in two; more get random splits
    drawn with a fixed seed, ten for each bit that their number needs.
    """
    if languages <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits or [(1,) * languages]).T
    random = np.random.default_rng(5)
    bits = 10 * int(np.ceil(np.log2(languages)))
    half = np.where(np.arange(languages) % 2, 1, -1)
    return np.array([random.permutation(half) for _ in range(bits)]).T


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # language x bit
    weights: np.ndarray   # n-gram bucket x bit: log odds of the bit
    scale: np.ndarray     # per bit: least margin of a language's own n-grams
    #: Texts whose two nearest codewords are closer than this are flagged.
    narrow: float = 0.2

    def decode(self, text: np.ndarray) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether another language is about as near."""
        total, n = np.zeros(self.code.shape[1]), 0
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0)
            n += len(buckets)
        # Bits that part the languages more clearly weigh more.
        loss = (np.exp(-np.clip(self.code * (total / max(n, 1) / self.scale), -8, 8)) * self.scale).sum(axis=1) / self.scale.sum()
        near = np.exp(-(loss - loss.min()))
        share = near / near.sum()
        order = np.lexsort((np.arange(len(share)), -share))
        gap = share[order[0]] - share[order[1]] if len(order) > 1 else 1.0
        return self.languages[order[0]], float(share[order[0]]), bool(gap < self.narrow)


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on the n-gram counts of all rows with ``text`` and ``lang``; None without such rows.

    Counts are summed over the cluster. Only one number for each language and
    bucket reaches the driver. Every bit's classifier sees each language on
    either side with the same weight, however many documents it has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(byte_views(batch.column(0)), batch.column(1).to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(text):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "bucket": pa.array(some, pa.int32()),
                                   "n": pa.array(own[some], pa.int64())})

    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL") \
        .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return None
    counts = np.full((len(languages), BUCKETS), 0.5)
    for r in rows:
        counts[languages.index(r.lang), r.bucket] += r.n
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    one, other = (code > 0).astype(float), (code < 0).astype(float)
    mean = lambda side: (shares.T @ side + 1e-9) / (side.sum(axis=0) + 1e-9)
    weights = np.log(mean(one) / mean(other)) if len(languages) > 1 else np.zeros((BUCKETS, code.shape[1]))
    scale = np.maximum((code * (shares @ weights)).min(axis=0), 1e-3)
    return LanguageModel(languages, code, weights, scale)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to ``docs``; like-named columns are replaced.

    Only the text is looked at, all of it. A null text, one without letters, and
    any text without a model is ``und`` with score 0. Ties go to the language
    that comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value and LanguageModel(**shared.value)
        for batch in batches:
            spelled = batch.column(batch.num_columns - 1).to_pylist()
            texts = byte_views(batch.column(batch.schema.get_field_index("text")))
            found = [model.decode(t) if s and model else (UNKNOWN, 0.0, False) for t, s in zip(texts, spelled)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.bool_())], [*batch.schema.names[:-1], "lang_pred", "score", "ambiguous"])

    own = docs.select([c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous", "has_letters")])
    schema = StructType([*own.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType())])
    return own.withColumn("has_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which never take part in fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model fitted on four fifths of those with a known one."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
