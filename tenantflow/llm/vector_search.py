"""Approximate nearest neighbours by windows on shifted space-filling curves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tenantflow.llm.tables import table
from tenantflow.llm.vectors import comparable, cosines, matrix

#: Curves, key ranges that each is cut into, and ranges on either side that a query looks into.
#: Vectors without any structure need windows as wide as these for nine of ten neighbours.
CURVES, RANGES, REACH = 8, 40, 4
#: Dimensions that vectors are projected to, and bits of a curve's grid in each.
DIMENSIONS, BITS = 4, 10
#: Rows that a task compares with its queries at once.
BLOCK = 4000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each column of grid coordinates.

    From the coarsest bit on, each half of an axis turns or mirrors the part of
    the curve inside it; a Gray code then gives the order of the parts.
    """
    x = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level) & 1
    return key


def curve_positions(vectors: np.ndarray, ids: np.ndarray, seed: int) -> np.ndarray:
    """Positions of unit vectors on every curve, one column each.

    Each curve has its own projection and shift. A fraction made from the id
    parts equal vectors, which could otherwise fill one range alone. Each curve
    orders them differently, so that together the windows reach all of them.
    """
    random = np.random.default_rng(seed)
    width = vectors.shape[1]
    dims, found = min(DIMENSIONS, width), []
    for curve in range(CURVES):
        part = ids.astype(np.uint64) + np.uint64(curve << 56)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            part = (part ^ part >> np.uint64(shift)) * np.uint64(factor)
        part = (part >> np.uint64(44)) / 2.0 ** 20
        axes = np.linalg.qr(random.normal(size=(width, dims)))[0]
        place = vectors @ axes * np.sqrt(width) / 4 + 0.375 + 0.25 * random.random(dims)
        cells = (np.clip(place, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64)
        found.append(hilbert_keys(cells.T, BITS) + part)
    return np.array(found).T


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5, seed: int = 11) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id, rank, vec_id, score``.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them. Every row is placed on every curve, and the curves are cut into ranges
    of equal row counts. A query meets the rows in its own range and the next
    ones on each curve; what it finds there is merged and ranked by cosine on
    the original vectors, ties by the smaller id. Vectors that cannot be
    compared take no part. Repeated ids count once. An empty table gives no rows.
    """
    rows = comparable(rows.select("vec_id", "embedding").where("vec_id IS NOT NULL"))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                at = curve_positions(matrix(batch.column(1)), batch.column(0).to_numpy(), seed)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at), pa.list_(pa.float64()))],
                                                 ["vec_id", "embedding", "at"])

    placed = rows.mapInArrow(place, StructType([*rows.schema.fields, StructField("at", ArrayType(DoubleType()))]))
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = placed.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(F.col("at")[c], shares, 2000).alias(f"c{c}")
                                                       for c in range(CURVES)]).first()
    salts = max(1, -(-cuts.n // (RANGES * BLOCK)))

    def range_on(curve: int) -> Column:
        starts = F.array(*[F.lit(float(x)) for x in cuts[f"c{curve}"] or []])
        return F.size(F.filter(starts, lambda x: x <= F.col("at")[curve]))

    ranged = placed.select("vec_id", "embedding", F.posexplode(F.array(*[range_on(c) for c in range(CURVES)])).alias("curve", "range"))
    stored = ranged.select("curve", "range", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"),
                           F.lit(False).alias("query"), "vec_id", "embedding")
    window = F.sequence(F.greatest(F.col("range") - REACH, F.lit(0)), F.least(F.col("range") + REACH, F.lit(RANGES - 1)))
    asking = ranged.where(is_query).select("curve", F.explode(window).alias("range"), "vec_id", "embedding") \
        .select("curve", "range", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
                F.lit(True).alias("query"), "vec_id", "embedding")

    def compare(part: pa.Table) -> pa.Table:
        query = part["query"].to_numpy()
        ids, vectors = part["vec_id"].to_numpy(), matrix(part["embedding"])
        asked, held = np.flatnonzero(query), np.flatnonzero(~query)
        found = []
        for at in range(0, len(asked) if len(held) else 0, 500):
            own = asked[at:at + 500]
            near = vectors[own] @ vectors[held].T
            near[ids[own][:, None] == ids[held][None]] = -9
            least = np.partition(near, -min(k, len(held)), axis=1)[:, -min(k, len(held))]
            q, c = np.nonzero((near >= least[:, None] - 1e-9) & (near > -5))
            q, c = own[q], held[c]
            score = cosines(vectors[q], vectors[c])
            order = np.lexsort((ids[c], -score, q))
            q, c, score = q[order], c[order], score[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            found.append((ids[q][rank < k], ids[c][rank < k], score[rank < k]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = stored.unionByName(asking).groupBy("curve", "range", "salt") \
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
