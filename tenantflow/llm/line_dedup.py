"""Removal of passages that repeat across documents, found by chunks of lines that their content delimits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenantflow.llm.tables import hash_filter, passes, settled, table

#: Words that repeated lines must have to be removed: several lines together, or a single one.
LEAST_WORDS, LONG_LINE = 20, 50
#: A line of so many words is a chunk by itself. Twenty words on shorter lines take seven of them.
OWN_CHUNK = 4
#: Runs that make up more than this share of all are joined by broadcast; there can't be more of them than its inverse.
HOT_SHARE = 1 / 5000
ROWS = 500
#: Odd, so that it has an inverse among the 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15


class Lines:
    """The lines of several texts, one after another, with their word counts and 64-bit hashes."""

    def __init__(self, texts: pa.Array):
        split = [(value.as_py() or "").split("\n") for value in texts]
        self.text = [line for lines in split for line in lines]
        self.doc_ends = np.cumsum([len(lines) for lines in split])
        self.words = np.array([len(line.split()) for line in self.text], np.int64)
        self.hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in self.text], np.uint64)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def chunks(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines that hold words, the chunk of each, and the hash of every chunk.

    A rolling hash over the hashes of two successive lines chooses the
    boundaries: of any two neighbouring places the one with the smaller value.
    So they depend on the nearest lines only, and text that is put in before a
    passage moves no boundary inside it. Lines of ``OWN_CHUNK`` words stand
    alone. Every run of 20 words therefore holds a whole chunk that is cut alike
    wherever the run occurs.
    """
    at = np.flatnonzero(lines.words)
    if not len(at):
        return at, at, np.zeros(0, np.int64)
    own, values = lines.words[at] >= OWN_CHUNK, lines.hashes[at]
    rolling = values + np.concatenate([values[:1], values[:-1]]) * np.uint64(_BASE)
    starts = own.copy()
    starts[1:] |= own[:-1] | (rolling[1:] <= rolling[:-1])
    starts[:-1] |= rolling[:-1] < rolling[1:]
    doc = np.searchsorted(lines.doc_ends, at, "right")
    starts[1:] |= doc[1:] != doc[:-1]
    starts[0] = True
    first = np.flatnonzero(starts)
    place = (np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))).astype(np.uint64)
    keys = np.add.reduceat((values ^ (values >> np.uint64(29))) * (np.uint64(2) * place + np.uint64(_BASE)), first)
    return at, np.cumsum(starts) - 1, keys.view(np.int64)


def line_runs(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """First line, and line after the last, of every shortest run that may be removed.

    From each line on, and back from each line, the shortest run of several
    lines with enough words is taken, and each long line by itself. Together
    they cover every longer run, so a repeated passage goes from its first line
    to its last, whatever stands around it.
    """
    n, words, doc_ends = len(lines.text), lines.words, lines.doc_ends
    upto, filled = _sums(words), _sums((words > 0).astype(np.int64))
    at = np.arange(n)
    doc = np.searchsorted(doc_ends, at, "right")
    end = np.maximum(np.searchsorted(upto, upto[:-1] + LEAST_WORDS), np.searchsorted(filled, filled[:-1] + 2))
    first = np.minimum(np.searchsorted(upto, upto[1:] - LEAST_WORDS, "right"), np.searchsorted(filled, filled[1:] - 2, "right")) - 1
    onward, back, single = end <= doc_ends[doc], first >= np.concatenate([[0], doc_ends])[doc], words >= LONG_LINE
    runs = np.unique(np.concatenate([at[onward] * (n + 1) + end[onward], first[back] * (n + 1) + at[back] + 1, at[single] * (n + 2) + 1]))
    return runs // (n + 1), runs % (n + 1)


def runs_on_repeated_chunks(lines: Lines, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of :func:`line_runs` that repeated chunks grow into over their neighbouring lines.

    A run goes on only if it touches a chunk that may be repeated and none of its lines is a chunk that isn't.
    """
    first, end = line_runs(lines)
    at, chunk, keys = chunks(lines)
    again = passes(repeated, keys)[chunk]
    touched, alone = np.zeros((2, len(lines.text)), np.int64)
    touched[at], alone[at] = again, ~again & (lines.words[at] >= OWN_CHUNK)
    touched, alone = _sums(touched), _sums(alone)
    some = (touched[end] > touched[first]) & (alone[end] == alone[first])
    return first[some], end[some]


def _by_blocks(rows: Callable[[pa.RecordBatch, Lines], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``rows`` of every block of documents (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield rows(part, Lines(part.column(1)))
    return run


def chunk_keys(part: pa.RecordBatch, lines: Lines) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(chunks(lines)[2])], ["key"])


def lines_to_compare(lines: Lines, repeated: np.ndarray) -> pa.RecordBatch:
    """Hash and text of the lines of all runs that may be repeated, each once."""
    first, end = runs_on_repeated_chunks(lines, repeated)
    change = np.bincount(first, minlength=len(lines.text) + 1) - np.bincount(end, minlength=len(lines.text) + 1)
    found = {lines.text[i]: i for i in np.flatnonzero(np.cumsum(change)[:-1])}
    hashes = lines.hashes[np.fromiter(found.values(), np.int64, len(found))].view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(list(found), pa.string())], ["hash", "line"])


def run_rows(part: pa.RecordBatch, lines: Lines, repeated: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
    """Document, first line, line after the last and identity of the runs that may be repeated.

    The identity is made of the hashes of the lines, and of their text too where different lines share a hash.
    """
    first, end = runs_on_repeated_chunks(lines, repeated)
    doc = np.searchsorted(lines.doc_ends, first, "right")
    start = np.concatenate([[0], lines.doc_ends])[doc]
    unclear, data = _sums(passes(shared, lines.hashes.view(np.int64)).astype(np.int64)), lines.hashes.tobytes()
    runs = [data[8 * a:8 * b] + ("\n".join(lines.text[a:b]).encode() if text else b"")
            for a, b, text in zip(first.tolist(), end.tolist(), unclear[end] > unclear[first])]
    return pa.RecordBatch.from_arrays([part.column(0).take(pa.array(doc)), pa.array(first - start), pa.array(end - start), pa.array(runs, pa.binary())],
                                      ["doc_id", "first", "end", "run"])


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and ``n_lines`` and ``removed_lines``.

    A passage is a run of whole lines: several with 20 words or more together,
    or a single one of 50 words or more. Of every passage that occurs again, in
    the same or another document, the occurrence in the smallest doc_id stays,
    there the first one; all others go, once their lines prove equal byte by
    byte and not just in their hashes. Other text is left exactly as it is, and so are null and
    empty texts. Documents are never dropped, even if nothing remains. Rows
    with the same doc_id count as one document: its passages stay in each of
    these rows. Columns named like those added are replaced.
    """
    of_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    broadcast = docs.sparkSession.sparkContext.broadcast
    keys = texts.mapInArrow(_by_blocks(chunk_keys), "key long")
    repeated = broadcast(hash_filter(keys.groupBy("key").count().where("count > 1").select("key")))
    compared = texts.mapInArrow(_by_blocks(lambda _, lines: lines_to_compare(lines, repeated.value)), "hash long, line string")
    shared = broadcast(hash_filter(compared.groupBy("hash").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("hash")))
    runs = settled(texts.mapInArrow(_by_blocks(lambda part, lines: run_rows(part, lines, repeated.value, shared.value)),
                                    f"doc_id {of_id}, first long, end long, run binary"))
    kept = settled(runs.groupBy("run").agg(F.min(F.struct("doc_id", "first", "end")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    hot = F.col("n") > (kept.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    found = runs.join(F.broadcast(kept.where(hot)), "run").unionByName(runs.join(kept.where(~hot), "run"))
    # Where a run overlaps its own first occurrence, only the lines after that one go.
    start = F.when(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("first") >= F.col("kept.first")), F.greatest("first", "kept.end")) \
        .otherwise(F.col("first"))
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) | (F.col("first") != F.col("kept.first"))) \
        .select("doc_id", start.alias("first"), "end").where("first < end") \
        .groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("gone"))
    own = docs.select([c for c in docs.columns if c not in ("n_lines", "removed_lines", "gone")])
    names = [*own.columns, "n_lines", "removed_lines"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at_text, at_gone = (batch.schema.get_field_index(c) for c in ("text", "gone"))
            for at in range(0, batch.num_rows, ROWS):
                part, texts, counts, removed = batch.slice(at, ROWS), [], [], []
                for value, gone in zip(part.column(at_text), part.column(at_gone).to_pylist()):
                    text = value.as_py()
                    lines = text.split("\n") if text else []
                    left = lines
                    if gone:
                        stays = np.ones(len(lines), bool)
                        for run in gone:
                            stays[run["first"]:run["end"]] = False
                        left = [x for x, stay in zip(lines, stays) if stay]
                        text = "\n".join(left)
                    texts.append(text)
                    counts.append(len(lines))
                    removed.append(len(lines) - len(left))
                columns = [pa.array(texts, pa.string()) if i == at_text else c for i, c in enumerate(part.columns) if i != at_gone]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names)

    schema = StructType([*own.schema.fields, StructField("n_lines", LongType()), StructField("removed_lines", LongType())])
    return own.join(gone, "doc_id", "left").select(*own.columns, "gone").mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_chunks(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "removed_lines")
