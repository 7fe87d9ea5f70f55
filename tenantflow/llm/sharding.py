"""Balanced shards of indivisible groups by differencing of partial partitions."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm.tables import settled, table
from tenantflow.operators.ranking import sequence_number

#: Groups that a task partitions at once; they take about 75 MB.
BLOCK = 100_000


def difference(parts: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions into one; each part lists the size of each of its bins.

    The two parts whose bins differ most are combined again and again, the
    fullest bin of one with the emptiest of the other. Returns for each part
    the final bin of each of its bins, and the sizes of the final bins.
    """
    if not parts:
        return [], []
    k = len(parts[0])
    sizes, made = list(parts), []
    heap = [(min(p) - max(p), i) for i, p in enumerate(parts)]
    heapq.heapify(heap)
    while len(heap) > 1:
        i, j = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        a, b = sizes[i], sizes[j]
        full = sorted(range(k), key=a.__getitem__, reverse=True)
        bare = sorted(range(k), key=b.__getitem__)
        both = [a[x] + b[y] for x, y in zip(full, bare)]
        made.append((i, full, j, bare))
        sizes[i] = sizes[j] = None
        heapq.heappush(heap, (min(both) - max(both), len(sizes)))
        sizes.append(both)
    final: list = [None] * len(sizes)
    final[-1] = list(range(k))
    for at in range(len(made) - 1, -1, -1):
        to = final[len(parts) + at]
        i, full, j, bare = made[at]
        final[i], final[j] = [0] * k, [0] * k
        for slot in range(k):
            final[i][full[slot]] = final[j][bare[slot]] = to[slot]
        final[len(parts) + at] = None
    return final[:len(parts)], sizes[-1]


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``most`` rows; the last may have fewer."""
    held, n = [], 0
    for batch in batches:
        while n + batch.num_rows >= most:
            yield pa.Table.from_batches([*held, batch.slice(0, most - n)])
            batch, held, n = batch.slice(most - n), [], 0
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def assign_shards(groups: DataFrame, shards: int, block: int = BLOCK) -> DataFrame:
    """Put each group of ``groups`` (``grp`` long, ``size`` long) into a shard: ``grp``, ``shard``.

    Every task partitions its own groups, at most ``block`` at once, whatever
    the size of its partition. The result is one partial partition of
    ``shards`` sizes for each block; only those are combined on the driver.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(blocks(batches, block)):
            part = part.sort_by([("size", "descending"), ("grp", "ascending")]).combine_chunks()
            bins, _ = difference([[size] + [0] * (shards - 1) for size in part["size"].to_pylist()])
            task = pa.array([TaskContext.get().partitionId() << 32 | number] * len(bins), pa.int64())
            yield from part.append_column("task", task).append_column("bin", pa.array([b[0] for b in bins], pa.int32())).to_batches()

    placed = settled(groups.select("grp", "size").mapInArrow(local, "grp long, size long, task long, bin int"))
    sums: dict[int, list[int]] = {}
    for r in placed.groupBy("task", "bin").agg(F.sum("size").alias("size")).collect():
        sums.setdefault(r.task, [0] * shards)[r.bin] = r.size
    order = sorted(sums)
    final, _ = difference([sums[t] for t in order])
    shard_of = groups.sparkSession.createDataFrame(
        [(t, b, s) for t, bins in zip(order, final) for b, s in enumerate(bins)], "task long, bin int, shard int")
    return placed.join(shard_of, ["task", "bin"]).select("grp", "shard")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Spread documents over shards of near equal bytes, equal texts in one shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The
    size is the text's UTF-8 bytes plus 1. Slots count from 0 within a shard by
    doc_id. A null text has no bytes and checksum 0 and goes with the empty
    texts. Repeated rows each get a slot. A group larger than a fair share
    fills its shard alone as far as possible. ``grown_shard`` is null: shards
    balanced by bytes are dealt anew when their number changes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("grp"))
    shard_of = assign_shards(sized.groupBy("grp").agg(F.sum("size").alias("size")), shards)
    placed = sized.join(shard_of, "grp").drop("grp")
    return sequence_number(placed, ["shard"], ["doc_id", "text_crc32"], "slot") \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("slot") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return shard_documents(table(spark, folder, "documents"))
