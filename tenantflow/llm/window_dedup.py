"""Removal of every long string that occurs more than once, by a radix sort of suffixes to a limited depth.

Each start of a window (400 bytes) is a suffix that is ordered by its first 400
bytes only. The first digit is the window's least 100-byte gram: neighbouring
suffixes share it, so a whole range of them travels as one row. A range that
meets no equal digit is unique and done, and so is one that is equal to another
as a whole. The few others go on, digit by digit, until the suffixes that are
still equal after 400 bytes remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm.shingles import mixed
from tenantflow.llm.tables import byte_views, table

WINDOW, DIGIT = 400, 100
#: Bytes that are hashed at once; small enough for a processor's cache.
PIECE = 1 << 15
#: Ranges with the same first digit that one task orders by itself; larger groups are ordered by Spark.
GROUP = 10_000
BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_LOW = np.uint64(1)


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE + WINDOW + DIGIT, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSE = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def digits_of(data: np.ndarray) -> np.ndarray:
    """A number for the ``DIGIT`` bytes from each place on, as far as they reach."""
    found = []
    for at in range(0, len(data) - DIGIT + 1, PIECE):
        part = data[at:at + PIECE + DIGIT - 1]
        upto = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _POWERS[:len(part)], out=upto[1:])
        found.append(mixed((upto[DIGIT:] - upto[:-DIGIT]) * _INVERSE[:len(part) - DIGIT + 1]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def chained(numbers: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(numbers[0]), np.uint64)
    for x in numbers:
        total = mixed(total * np.uint64(BASE) + x)
    return total


def window_ranges(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of neighbouring windows with the same least gram, in texts that end before ``ends``.

    Gives, piece by piece: text, first start in ``data``, number of starts,
    distance from there to the gram, the gram's number, and a number for all
    bytes of the range.
    """
    width = WINDOW - DIGIT + 1
    bits = np.uint64((width - 1).bit_length() + 1)
    place = np.arange(width, dtype=np.uint64)
    for s in range(0, len(data) - WINDOW + 1, PIECE):
        part = data[s:s + PIECE + WINDOW - 1]
        n = len(part) - WINDOW + 1
        grams = digits_of(part)
        blocks = -(-len(grams) // width)
        keys = np.full(blocks * width, ~np.uint64(0))
        keys[:len(grams)] = grams
        # The low bits tell a gram's place, so that the first of several equal ones is the least.
        odd = (np.arange(blocks, dtype=np.uint64) & _LOW) << (bits - _LOW)
        keys = ((keys.reshape(-1, width) >> bits << bits) | place | odd[:, None]).T.copy()
        before = np.minimum.accumulate(keys[::-1], axis=0)[::-1].T.ravel()[:n]
        after = np.minimum.accumulate(keys, axis=0).T.ravel()[width - 1:width - 1 + n]
        left = before >> bits <= after >> bits
        least = np.where(left, before, after)
        new = np.ones(n, bool)
        np.not_equal(least[1:], least[:-1], out=new[1:])
        one, other = np.searchsorted(ends, s, "right"), np.searchsorted(ends, s + len(part), "right")
        for border in (ends[one:other] - s, ends[one:other] - s - WINDOW + 1):  # a text starts, no window starts any more
            new[border[(border >= 0) & (border < n)]] = True
        first = np.flatnonzero(new)
        many = np.diff(first, append=n)
        text = np.searchsorted(ends, s + first, "right")
        whole = s + first + WINDOW <= ends[text]
        text, first, many = text[whole], first[whole], many[whole]
        offset = (least[first] & ((_LOW << (bits - _LOW)) - _LOW)).astype(np.int64)
        gram = np.where(left[first], first // width, (first + width - 1) // width) * width + offset
        last = first + many - 1 + WINDOW - DIGIT
        steps = [grams[np.minimum(first + at, last)] for at in range(0, 2 * WINDOW - DIGIT, DIGIT)]
        yield text, s + first, many, gram - first, grams[gram], chained([many.astype(np.uint64), *steps])


RANGE = "row long, also long, first long, starts int, times int, gram int, digit long, whole long"


def text_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges of all texts. Equal ones that follow each other, as in a line of dashes, are one row."""
    for batch in batches:
        views = list(byte_views(batch.column(2)))
        sizes = np.array([len(v) for v in views], np.int64)
        ends = np.cumsum(sizes)
        row, also = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for text, first, many, gram, digit, whole in window_ranges(np.concatenate(views) if views else np.zeros(0, np.uint8), ends):
            if not len(text):
                continue
            same = (text[1:] == text[:-1]) & (digit[1:] == digit[:-1]) & (whole[1:] == whole[:-1]) & (first[:-1] + many[:-1] == first[1:])
            new = np.flatnonzero(np.concatenate([[True], ~same]))
            times = np.diff(new, append=len(text))
            text, first, many, gram = text[new], first[new], many[new], gram[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[text]), pa.array(also[text]), pa.array(first - (ends - sizes)[text]), pa.array(many, pa.int32()), pa.array(times, pa.int32()),
                 pa.array(gram, pa.int32()), pa.array(digit[new].view(np.int64)), pa.array(whole[new].view(np.int64))],
                ["row", "also", "first", "starts", "times", "gram", "digit", "whole"])


def range_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed ranges of each text."""
    for batch in batches:
        for row, also, text, listed in zip(batch.column("row"), batch.column("also"), byte_views(batch.column("text")), batch.column("ranges")):
            listed = listed.values
            first, starts = listed.field("first").to_numpy(), listed.field("starts").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(row, len(first)), pa.repeat(also, len(first)), *(listed.field(c) for c in ("first", "starts", "gram", "digit")),
                 pa.array([text[a:a + n + WINDOW - 1].tobytes() for a, n in zip(first.tolist(), starts.tolist())], pa.binary())],
                ["row", "also", "first", "starts", "gram", "digit", "bytes"])


def range_windows(part: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Range, start and first digit of each window of the ranges in ``part``, and its further digits."""
    views = list(byte_views(part["bytes"].combine_chunks() if isinstance(part, pa.Table) else part["bytes"]))
    starts = part["starts"].to_numpy().astype(np.int64)
    base = np.cumsum([0] + [len(v) for v in views[:-1]])
    grams = digits_of(np.concatenate(views))
    owner = np.repeat(np.arange(len(starts)), starts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    # Equal windows have their least gram at the same distance.
    distance = (part["gram"].to_numpy().astype(np.int64)[owner] - inside).view(np.uint64)
    at = base[owner] + inside
    return owner, part["first"].to_numpy()[owner] + inside, chained([part["digit"].to_numpy().view(np.uint64)[owner], distance]), \
        [grams[at + d] for d in range(0, WINDOW, DIGIT)]


def still_equal(key: np.ndarray) -> np.ndarray:
    """Places of the values that are not alone."""
    order = np.argsort(key, kind="stable")
    edge = np.ones(len(key) + 1, bool)
    np.not_equal(key[order][1:], key[order][:-1], out=edge[1:-1])
    return np.sort(order[~(edge[1:] & edge[:-1])])


def order_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts among ranges sorted by their first digit, pass by pass over the other digits."""
    def ordered(part: pa.Table) -> pa.RecordBatch:
        owner, start, key, digits = range_windows(part)
        left = np.arange(len(owner))
        for digit in digits:
            key = chained([key, digit[left]])
            some = still_equal(key)
            left, key = left[some], key[some]
        new = np.concatenate([[True], (np.diff(left) != 1) | (np.diff(owner[left]) != 0)])[:len(left)]
        head = left[new]
        tail = left[np.append(np.flatnonzero(new)[1:], len(left)) - 1] if len(left) else left
        return pa.RecordBatch.from_arrays([pa.array(part[c].to_numpy()[owner[head]]) for c in ("row", "also")] + [pa.array(start[head]), pa.array(start[tail])],
                                          ["row", "also", "first", "last"])

    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        digit = held["digit"].to_numpy()
        done = int(np.searchsorted(digit, digit[-1])) if len(digit) else 0  # the last group may go on
        if done:
            yield ordered(held.slice(0, done))
            held = held.slice(done)
    if held is not None and held.num_rows:
        yield ordered(held)


def window_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the ranges, with all its digits in one number."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            owner, start, key, digits = range_windows(part)
            yield pa.RecordBatch.from_arrays(
                [part[c].take(pa.array(owner)) for c in ("row", "also", "digit")] + [pa.array(chained([key, *digits]).view(np.int64)), pa.array(start)],
                ["row", "also", "digit", "window", "first"])


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its repeated windows, and the spans that went."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, removed = [], []
        for text, runs in zip(byte_views(batch.column("text")), batch.column("runs")):
            spans = []
            if runs.is_valid:
                runs = runs.values
                first, end = runs.field("first").to_numpy(), runs.field("last").to_numpy() + WINDOW
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
                spans = list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()), pa.array(removed, span)],
                                         ["doc_id", "text", "kept", "removed"])


def remove_repeated_windows(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Texts without the strings of ``WINDOW`` bytes that occur again: ``doc_id, text, kept, removed``.

    Texts are UTF-8 bytes. A byte goes when any string of 400 bytes over it also
    starts at another place of the corpus, in the same text or another; no copy
    stays. Strings never cross texts, and all are judged on the texts as given.
    ``kept`` holds the other bytes (binary: a cut may split a character) and
    ``removed`` the longest spans that went, with ``end`` exclusive. Null, empty
    and short texts lose nothing; a null text has an empty ``kept``. Rows that
    are repeated are copies of each other, also when they share a doc_id. Of
    other columns none is used or returned. More than ``group`` different ranges
    with the same first digit are compared by Spark instead of one task.
    """
    of_id = docs.schema["doc_id"].dataType.simpleString()
    # Two hashes stand for a row, so that rows with equal ids stay apart.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text", "doc_id").alias("also"), "doc_id", "text")
    own = ["row", "also"]
    ranges = texts.where(F.octet_length("text") >= WINDOW).select(*own, "text").mapInArrow(text_ranges, RANGE)
    kinds = ranges.groupBy("digit", "whole").agg(F.sum("times").alias("n"), *[F.first(c).alias(c) for c in (*own, "first", "starts", "gram")])
    shared = kinds.groupBy("digit").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds")).where("all > 1").drop("all")
    kinds = kinds.join(shared, "digit")
    equal = ranges.join(kinds.where("n > 1").select("digit", "whole"), ["digit", "whole"]) \
        .select(*own, "first", (F.col("first") + F.col("starts") * F.col("times") - 1).alias("last"))

    # Of ranges that are equal as a whole, one is enough to find those that are equal in part.
    def in_part(some: DataFrame) -> DataFrame:
        listed = some.groupBy(own).agg(F.collect_list(F.struct("first", "starts", "gram", "digit")).alias("ranges"))
        return texts.join(listed, own).mapInArrow(range_bytes, "row long, also long, first long, starts int, gram int, digit long, bytes binary")

    run = "row long, also long, first long, last long"
    small = in_part(kinds.where((F.col("kinds") > 1) & (F.col("kinds") <= group))) \
        .repartition("digit").sortWithinPartitions("digit").mapInArrow(order_groups, run)
    windows = in_part(kinds.where(F.col("kinds") > group)) \
        .mapInArrow(window_keys, "row long, also long, digit long, window long, first long")
    again = windows.groupBy("digit", "window").count().where("count > 1").drop("count")
    large = windows.join(again, ["digit", "window"]).select(*own, "first", F.col("first").alias("last"))
    runs = equal.unionByName(small).unionByName(large).groupBy(own).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return texts.join(runs, own, "left") \
        .mapInArrow(cut_out, f"doc_id {of_id}, text string, kept binary, removed array<struct<start: long, end: long>>")


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what is left of every document without its repeated strings."""
    found = remove_repeated_windows(table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), gone.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
