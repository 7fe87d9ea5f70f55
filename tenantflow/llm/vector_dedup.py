"""Near-duplicate vectors by binary codes of a learned rotation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenantflow.llm.components import connected_components, local_roots
from tenantflow.llm.tables import settled, table
from tenantflow.llm.vectors import comparable, cosines, matrix

#: Vectors that the rotation is learned on, those with the smallest hashes of their ids.
SAMPLE = 10_000
#: A code is cut into so many tables. Codes meet in a table where they differ in one bit at most.
TABLES = 4
#: Stored vectors of one bucket, and asking ones, that meet in one block, and pairs that a task compares at once.
BUCKET_ROWS, PAIRS = 2000, 400_000
#: Rows of all the blocks that a task gets, about.
TASK_ROWS = 50_000


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the codes, by iterative quantisation.

    Starting from a random rotation of the principal components, each round
    takes the signs as they are and turns the components towards them.
    """
    mean = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[:64].T
    parts = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(parts.shape[1], parts.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(parts.T @ np.where(parts @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return mean, axes @ turn


def codes_of(vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    bits = (vectors - mean) @ axes >= 0
    return (bits.astype(np.uint64) << np.arange(bits.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def blocks_of(coded: DataFrame, group: str, size: int) -> tuple[DataFrame, int]:
    """Stored and asking vectors dealt into blocks (``bucket``), and how many tasks these fill.

    A table's buckets hold the vectors with equal ``size`` bits of the code. All
    vectors ask in their own bucket and in those one bit away. Both sides of a
    bucket are split, and every part of one meets every part of the other.
    """
    value = lambda t: F.shiftrightunsigned("code", t * size).bitwiseAND(F.lit((1 << size) - 1))
    key = lambda t, v: F.xxhash64(F.col(group), F.lit(t), v)
    stored = coded.select("vec_id", "copies", "embedding", "code", F.posexplode(F.array(*[key(t, value(t)) for t in range(TABLES)])).alias("t", "key"))
    near = F.array(*[F.array(*[key(t, value(t).bitwiseXOR(F.lit(flip))) for flip in (0, *(1 << b for b in range(size)))])
                     for t in range(TABLES)])
    asking = coded.select("vec_id", "hash", "code", F.posexplode(near).alias("t", "keys")) \
        .select("vec_id", "hash", "code", "t", F.posexplode("keys").alias("flip", "key"))
    # Every stored vector asks in its own bucket too, without a flipped bit.
    sizes = settled(asking.groupBy("key").agg(F.count_if(F.col("flip") == 0).alias("held"), F.count(F.lit(1)).alias("asked")).where("held > 0")
                    .withColumns({c: F.ceil(F.col(n) / BUCKET_ROWS).cast("int") for c, n in (("parts", "held"), ("blocks", "asked"))}))
    total = sizes.agg(F.sum(F.col("held") * F.col("blocks") + F.col("asked") * F.col("parts"))).first()[0]
    tasks = -(-total // TASK_ROWS)
    sizes = sizes.select("key", "parts", "blocks")
    split = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = stored.join(sizes, "key").withColumn("part", split("parts")).withColumn("block", each("blocks")).select(
        F.xxhash64("key", "part", "block").alias("bucket"), F.lit(False).alias("asks"), "t", "vec_id", "copies", "code", "embedding")
    asking = asking.join(sizes, "key").join(coded.select("vec_id", "hash", "embedding").dropDuplicates(["vec_id", "hash"]), ["vec_id", "hash"]) \
        .withColumn("block", split("blocks")).withColumn("part", each("parts")).select(
        F.xxhash64("key", "part", "block").alias("bucket"), F.lit(True).alias("asks"), "t", "vec_id", F.lit(0).cast("bigint").alias("copies"), "code", "embedding")
    return stored.unionByName(asking), tasks


def link_vectors(rows: DataFrame, group: str = "label", least: float = 0.98) -> DataFrame:
    """Group near-duplicate vectors: ``vec_id, n_links, component_id, kept``, a row for each vector.

    Vectors link when they agree in ``group``, which must not be null, and their
    cosine is at least ``least``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id reachable by links, and the
    vector of that id is kept. Equal vectors are compared as one, which counts
    as often as it occurs. A pair is found in the first table where its codes
    differ in one bit at most, and is compared there on the original vectors.
    Large buckets are compared block by block in several tasks; a task returns
    counts and a star for each group of linked vectors, never the pairs.
    Vectors that cannot be compared link with nothing. Rows with the same id
    count as one vector each, but never as links of each other.
    """
    known = comparable(rows.where(F.col("vec_id").isNotNull() & F.col(group).isNotNull()).select("vec_id", "embedding", group))
    sample = [r.embedding for r in known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    mean, axes = learn_rotation(matrix(pa.array(sample, pa.list_(pa.float64()))))
    # Equal rows by two hashes, 128 bits together. An id that has several vectors shares none with other ids.
    own = [group, "hash", "more"]
    known = known.withColumns({"hash": F.xxhash64(F.lit(1), "embedding"), "more": F.xxhash64(F.lit(2), "embedding")})
    alone = F.when(F.count(F.lit(1)).over(Window.partitionBy("vec_id")) > 1, F.col("vec_id"))
    members = settled(known.groupBy("vec_id", *own).agg(F.count(F.lit(1)).alias("times")).withColumn("same", F.struct(*own, alone.alias("alone")))
                      .select("vec_id", "times", "same"))
    firsts = settled(members.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.sum("times").alias("copies")))
    known = known.join(firsts.select("vec_id", "copies", *[F.col("same")[c].alias(c) for c in own]), ["vec_id", *own]) \
        .dropDuplicates(["vec_id", *own]).select("vec_id", "embedding", group, "hash", "copies")
    bits = axes.shape[1]
    size = -(-bits // TABLES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code = pa.array(codes_of(matrix(batch.column(1)), mean, axes), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, code], [*batch.schema.names, "code"])

    coded = settled(known.mapInArrow(encode, StructType([*known.schema.fields, StructField("code", LongType())])))
    blocks, tasks = blocks_of(coded, group, size)

    def compare(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, code, t, vectors = part["vec_id"].to_numpy(), part["code"].to_numpy(), part["t"].to_numpy(), matrix(part["embedding"])
        bucket, copies, asks = part["bucket"].to_numpy(), part["copies"].to_numpy(), part["asks"].to_numpy()
        asked, held = np.flatnonzero(asks), np.flatnonzero(~asks)
        held = held[np.argsort(bucket[held], kind="stable")]
        first, end = (np.searchsorted(bucket[held], bucket[asked], side) for side in ("left", "right"))
        upto = np.cumsum(end - first)
        links, ends = np.zeros(len(ids), np.int64), []
        at = 0
        while at < len(asked):
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, "right")))
            n = (end - first)[at:to]
            a = np.repeat(asked[at:to], n)
            b = held[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:to], n)]
            differ = code[a] ^ code[b]
            new = ids[a] != ids[b]
            for table_no in range(TABLES - 1):
                apart = np.bitwise_count(differ >> (table_no * size) & ((1 << size) - 1))
                new &= (t[a] <= table_no) | (apart > 1)
            a, b = a[new], b[new]
            same = cosines(vectors[a], vectors[b]) >= least
            a, b = a[same], b[same]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            ends.append(local_roots(ids[a], ids[b]))
            at = to
        nodes, roots = (np.concatenate(x) for x in zip(*ends)) if ends else (np.zeros(0, np.int64),) * 2
        some = np.flatnonzero(links)
        return pa.table({"vec_id": pa.array(np.concatenate([ids[some], nodes]), pa.int64()),
                         "n": pa.array(np.concatenate([links[some], np.zeros(len(nodes), np.int64)]), pa.int64()),
                         "root": pa.array(np.concatenate([ids[some], roots]), pa.int64())})

    found = settled(blocks.withColumn("task", F.pmod("bucket", F.lit(tasks)))
                    .groupBy("task").applyInArrow(compare, "vec_id long, n long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("vec_id <> root"), "vec_id", "root").withColumnRenamed("node", "vec_id")
    linked = firsts.join(links, "vec_id", "left").join(groups, "vec_id", "left") \
        .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies")).alias("n"), F.coalesce("component", "vec_id").alias("component"))
    of_id = members.join(linked, "same").select("vec_id", (F.col("n") - F.col("times")).alias("n_links"), "component") \
        .groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return rows.select("vec_id").join(of_id, "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with equal labels."""
    return link_vectors(table(spark, folder, "embeddings"))
