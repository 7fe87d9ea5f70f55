"""Alerts while a tenant's stream is silent, raised by the passing time and not by the tenant's next message."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.profiles import topic_routes
from tenantflow.streaming.sinks import read_table_or_empty, write_batch

RUNS_SCHEMA = "tenant string, first bigint, last bigint"
ALERTS_SCHEMA = ("tenant string, silent_from timestamp, silent_until timestamp, hours bigint, "
                 "change string, batch_id bigint")


def busy_runs(hours: DataFrame) -> DataFrame:
    """Overlapping and adjoining spans of hours (tenant, first, last) joined into the longest ones."""
    order = Window.partitionBy("tenant").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    return hours.withColumn("starts", starts) \
        .withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("tenant", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def silences(runs: DataFrame) -> DataFrame:
    """The gaps between a tenant's busy runs, and the one from its last run to the current hour.

    The current hour is the latest of all runs. It isn't over, so it is never silent.
    """
    def start(hour: Column) -> Column:
        return F.timestamp_seconds(hour * 3600)

    now = runs.agg(F.max("last")).first()[0]
    after = F.lead("first").over(Window.partitionBy("tenant").orderBy("first"))
    return runs.filter(F.col("tenant").isNotNull()).withColumn("until", after) \
        .withColumn("hours", F.coalesce("until", F.lit(now).cast("bigint")) - F.col("last") - 1).filter("hours > 0") \
        .select("tenant", start(F.col("last") + 1).alias("silent_from"), start(F.col("until")).alias("silent_until"), "hours")


class SilenceAlerts:
    """``foreachBatch`` handler that keeps the busy runs of every tenant and tells what changed.

    The runs after each micro-batch are a snapshot of their own, and only the
    last one is read: state grows with the number of silences, not with
    traffic or micro-batches. A repeated micro-batch starts from the same
    snapshot and so writes the same alerts again in the same place.
    """

    def __init__(self, root: str, profiles_raw: DataFrame):
        self.root = root
        self.topics = topic_routes(profiles_raw).filter("mode = 'stream'").select("topic", "tenant")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_runs(spark, self.root, batch_id - 1)
        hour = F.floor(F.unix_seconds("timestamp") / 3600)
        # Topics of no tenant, and the clock, only tell which hour it is.
        seen = batch.select("topic", hour.alias("first")).distinct().join(self.topics, "topic", "left") \
            .select("tenant", "first", F.col("first").alias("last"))
        busy_runs(before.unionByName(seen)).write.mode("overwrite").parquet(_snapshot(self.root, batch_id))
        old = silences(before).withColumnsRenamed({"silent_until": "old_until", "hours": "old_hours"})
        new = silences(read_runs(spark, self.root, batch_id))
        change = F.when(F.col("old_hours").isNull(), "raised").when(F.col("hours").isNull(), "withdrawn") \
            .when(F.col("old_until").eqNullSafe(F.col("silent_until")), None) \
            .when(F.col("old_until").isNull(), "closed").otherwise("corrected")
        changes = new.join(old, ["tenant", "silent_from"], "full").withColumn("change", change).filter("change IS NOT NULL")
        write_batch(changes.select("tenant", "silent_from", "silent_until", "hours", "change"), _alerts(self.root), batch_id)


def _snapshot(root: str, batch_id: int) -> str:
    return os.path.join(root, "busy_runs", str(batch_id))


def _alerts(root: str) -> str:
    return os.path.join(root, "alerts")


def read_runs(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Busy runs after a micro-batch; none before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], RUNS_SCHEMA)
    return spark.read.schema(RUNS_SCHEMA).parquet(_snapshot(root, batch_id))


def wall_clock(spark: SparkSession) -> DataFrame:
    """A stream of the current time, one row a second, also while no message comes."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


def watch_silences(messages: DataFrame, profiles_raw: DataFrame, root: str, clock: DataFrame | None = None,
                   available_now: bool = True, interval: str = "1 minute"):
    """Follow the stream ``messages`` and write an alert for each change to a tenant's silences.

    An alert is ``raised`` once an hour without messages is over, and only
    once for a silence of many hours. It is ``closed`` when traffic resumes, and
    ``corrected`` or ``withdrawn`` when late messages refute it. Without a
    ``clock`` time passes with the messages of all topics; with
    :func:`wall_clock` also while every topic is silent. A restart with the same
    ``root`` goes on where it stopped and needs the same kind of clock. With
    ``available_now`` the call returns when caught up, else it returns the
    running query.
    """
    rows = messages.select("topic", "timestamp")
    if clock is not None:
        rows = rows.unionByName(clock.select(F.lit(None).cast("string").alias("topic"), "timestamp"))
    writer = rows.writeStream.foreachBatch(SilenceAlerts(root, profiles_raw)) \
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    if not available_now:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, with the micro-batch that wrote them."""
    return read_table_or_empty(spark, _alerts(root), ALERTS_SCHEMA)


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """Every silence as known after the last micro-batch; ``silent_until`` is null while it lasts."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "busy_runs"))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [int(f.getPath().getName()) for f in fs.listStatus(folder)
            if fs.exists(f.getPath().suffix("/_SUCCESS"))] if fs.exists(folder) else []
    return silences(read_runs(spark, root, max(done, default=-1)))


# Equivalent SQL (DuckDB) over all messages, used by the tests.
STREAM_SILENCES_SQL = """
WITH busy AS (SELECT DISTINCT tenant, date_trunc('hour', "timestamp") AS hour
              FROM topic_messages JOIN tenant_profiles ON topic = stream_topic),
gaps AS (SELECT tenant, hour + INTERVAL 1 HOUR AS silent_from, lead(hour) OVER (PARTITION BY tenant ORDER BY hour) AS silent_until,
           (SELECT max(date_trunc('hour', "timestamp")) FROM topic_messages) AS now FROM busy)
SELECT tenant, silent_from, silent_until, date_diff('hour', silent_from, coalesce(silent_until, now)) AS hours
FROM gaps WHERE silent_from < coalesce(silent_until, now)
"""
