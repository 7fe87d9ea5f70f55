"""Reading the corpus tables, and the text buffers that tasks get from Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.session import ensure_checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Lets Spark delete the shuffle files of a query once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    For results that several later steps read: they all see the same rows, and
    losing an executor loses none of them. The shuffle files behind them are of
    no more use and go at once, so a long job needs disk for one step at a time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a query takes the setting when it is made
    finally:
        conf.set(_CLEANUP, before)


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text without copying them; a null text has none."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[offsets[i]:offsets[i + 1]] if valid[i] else data[:0]


#: Slots of a hash filter: 2 MB that are sent to every executor, whatever the size of the data.
SLOTS = 1 << 24


def hash_filter(values: DataFrame) -> np.ndarray:
    """Marks the slots of all values in the one column of ``values``, whole numbers.

    Lets a scan skip most rows that a later join would drop. A full filter
    skips fewer rows and never one that is needed.
    """
    slot = F.pmod(F.col(values.columns[0]), F.lit(SLOTS))
    words = values.select(F.shiftright(slot, 5).cast("int").alias("word"), (slot % 32).cast("int").alias("bit")) \
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect()
    found = np.zeros(SLOTS // 32, np.uint32)
    for word, bits in words:
        found[word] = bits
    return found


def passes(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values may be among those that the filter was made from."""
    slot = values.astype(np.int64) % SLOTS
    return found[slot >> 5] >> (slot & 31).astype(np.uint32) & 1 == 1
