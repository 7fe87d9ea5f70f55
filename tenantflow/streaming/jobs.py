"""Smaller streaming jobs: the micro-batch table sink, a topic replica, staging
discovery with a durable ledger, and the hourly traffic report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.functions.text import is_visible
from tenantflow.operators.messages import period_seconds
from tenantflow.operators.ranking import sequence_number
from tenantflow.profiles import topic_routes
from tenantflow.sources.tables import read_table
from tenantflow.sources.topics import TOPIC_COLUMNS, topic_stream
from tenantflow.streaming.sinks import read_table_or_empty, run_folder, write_batch


def start_table_sink(stream: DataFrame, path: str, checkpoint: str, columns: list[str],
                     available_now: bool = True, interval: str = "1 second"):
    """Append a stream to the table at ``path`` micro-batch by micro-batch.

    Each micro-batch owns its ``batch_id`` partition (replay-safe) and the
    checkpoint records the source offsets, so a restart resumes with no gap
    and no duplicate. With ``available_now`` the call returns when caught up;
    otherwise it returns the running query (stop it with ``stop()``).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select(*columns), path, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=interval).start()


def microbatch_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy the whole topic log to a table; rows carry the micro-batch that wrote them."""
    root = root or run_folder(spark, "microbatch-sink", folder)
    path = os.path.join(root, "table")
    start_table_sink(topic_stream(spark, folder), path, os.path.join(root, "_checkpoint"),
                     ["topic", "partition", "offset", "value"])
    return read_table_or_empty(spark, path, "topic string, partition int, offset bigint, value binary, batch_id bigint")


def topic_scan_stream(spark: SparkSession, folder: str, topic: str = "stream-topic-2",
                      root: str | None = None) -> DataFrame:
    """Replicate one topic from its earliest record; the replica read back as a table."""
    root = root or run_folder(spark, f"topic-{topic}", folder)
    path = os.path.join(root, "table")
    start_table_sink(topic_stream(spark, folder).filter(F.col("topic") == topic), path,
                     os.path.join(root, "_checkpoint"), TOPIC_COLUMNS)
    schema = ("topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
              "timestampType int, batch_id bigint")
    return read_table_or_empty(spark, path, schema).select(*TOPIC_COLUMNS)


STAGED_SCHEMA = "file_id bigint, path string, modification_time timestamp, length bigint, head string"
LEDGER_SCHEMA = "file_id bigint, path string, modification_time timestamp, length bigint, seq bigint, batch_id bigint"


class DiscoveryLedger:
    """``foreachBatch`` handler numbering newly seen file versions in arrival order.

    A version is (path, length, modification_time). Versions already in the
    ledger (written by earlier micro-batches) are skipped; new ones get
    sequence numbers after the largest one so far.
    """

    def __init__(self, ledger: str, staging_dir: str | None = None):
        self.ledger = ledger
        self.staging_dir = staging_dir

    def __call__(self, listing: DataFrame, batch_id: int) -> None:
        spark = listing.sparkSession
        seen = read_table_or_empty(spark, self.ledger, LEDGER_SCHEMA).filter(F.col("batch_id") < batch_id)
        last = seen.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_last"))
        new = listing.filter(is_visible(F.col("path"), self.staging_dir)) \
            .select("file_id", "path", "modification_time", "length") \
            .join(seen.select("path", "length", "modification_time"), ["path", "length", "modification_time"],
                  "left_anti")
        ranked = sequence_number(new, [], ["modification_time", "path", "file_id"], "_r")
        out = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(last.withColumn("_k", F.lit(0))), "_k") \
            .select("file_id", "path", "modification_time", "length", (F.col("_last") + F.col("_r")).alias("seq"))
        write_batch(out, self.ledger, batch_id)


def staging_discovery(spark: SparkSession, folder: str, root: str | None = None,
                      staging_dir: str | None = None) -> DataFrame:
    """Discover staged file versions from the listing stream; the ledger read back."""
    root = root or run_folder(spark, "staging-discovery", folder)
    ledger = os.path.join(root, "ledger")
    listing = spark.readStream.schema(STAGED_SCHEMA).option("pathGlobFilter", "staged_files*.parquet").parquet(folder)
    listing.writeStream.foreachBatch(DiscoveryLedger(ledger, staging_dir)) \
        .option("checkpointLocation", os.path.join(root, "_checkpoint")) \
        .trigger(availableNow=True).start().awaitTermination()
    return read_table_or_empty(spark, ledger, LEDGER_SCHEMA) \
        .select("file_id", "path", "modification_time", "length", "seq")


def periodic_report_stream(spark: SparkSession, folder: str, root: str | None = None, period: str = "1 hour") -> DataFrame:
    """Traffic per tenant, mode and period, counted while messages arrive.

    Each micro-batch writes the counts of its own messages, and the report adds
    them up. So a message counts in its own period however late it arrives, and
    no state grows with the stream.
    """
    root = root or run_folder(spark, "periodic-report", folder)
    path = os.path.join(root, "counts")
    routes = topic_routes(read_table(spark, folder, "tenant_profiles")).select("topic", "tenant", "mode")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.join(routes, "topic").groupBy("tenant", "mode", F.window("timestamp", period).start.alias("window_start")) \
            .agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"))
        write_batch(counts, path, batch_id)

    topic_stream(spark, folder).writeStream.foreachBatch(write) \
        .option("checkpointLocation", os.path.join(root, "_checkpoint")) \
        .trigger(availableNow=True).start().awaitTermination()
    counts = read_table_or_empty(spark, path, "tenant string, mode string, window_start timestamp, "
                                              "messages bigint, bytes bigint, batch_id bigint")
    return counts.groupBy("tenant", "mode", "window_start").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")) \
        .withColumn("avg_bytes", F.col("bytes") / F.col("messages")) \
        .withColumn("rate", F.col("messages") / F.lit(period_seconds(period)))


def discover_staging_folder(spark: SparkSession, staging_dir: str, root: str, available_now: bool = True,
                            interval: str = "5 seconds"):
    """Discover new file versions arriving in a real staging folder, with the durable ledger.

    Spark's file streams take a path only once and so miss an upload that
    replaces another. Here the folder is listed anew each time (archive folders
    below it excluded, no file is opened), and every version that the ledger
    lacks gets the next sequence number. A stop at any point is harmless: what
    the ledger holds is never numbered again. Returns the ledger, or the running
    query, which lists the folder at each ``interval``, when ``available_now`` is false.
    """
    from tenantflow.sources.staging import list_waiting_files
    ledger = os.path.join(root, "ledger")

    def look(session: SparkSession) -> None:
        last = read_table_or_empty(session, ledger, LEDGER_SCHEMA).agg(F.max("batch_id")).first()[0]
        DiscoveryLedger(ledger)(list_waiting_files(session, staging_dir), 0 if last is None else last + 1)

    if not available_now:
        return spark.readStream.format("rate").load().writeStream.foreachBatch(lambda tick, _: look(tick.sparkSession)) \
            .option("checkpointLocation", os.path.join(root, "_clock")).trigger(processingTime=interval).start()
    look(spark)
    return read_table_or_empty(spark, ledger, LEDGER_SCHEMA) \
        .select("file_id", "path", "modification_time", "length", "seq")
