"""One ingest for all that waits: staged files and the messages of every tenant's topics.

A run first commits its input for each tenant: file versions and offset ranges.
Then it stores the rows of all tenants together, and ends for each tenant by
itself. A tenant whose rows can't be stored holds up no other, and the next call
finishes its run with just the input that was committed.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.operators import admission, messages, outcomes, records
from tenantflow.plans.batch import LEDGER_SCHEMA, RUN_LOG_SCHEMA, new_versions, routed_files, write_mongo
from tenantflow.plans.moves import finish_moves
from tenantflow.plans.store import (POSITION, gather_rows, new_run_id, place_rows, read_store, unfinished_runs,
                                    write_quarantine, write_run)
from tenantflow.profiles import KIND_STORED, TenantFunction, tenant_transform, topic_routes
from tenantflow.sources.tables import Tables
from tenantflow.streaming.sinks import read_table_or_empty

TAKEN, DONE, LEDGER = "platform_taken", "platform_done", "platform_moves"
TAKEN_SCHEMA = ("tenant string, mode string, kind string, file_id bigint, path string, name string, length bigint, "
                "modification_time timestamp, extra_name string, accepted boolean, topic string, partition int, "
                "lo bigint, hi bigint, messages bigint, bytes bigint, before bigint, run_id string")
#: Stands for a tenant in the names of runs over topics that belong to none.
NOBODY = "nobody"
MODES = ("batch", "stream")


@dataclass
class Waiting:
    """What may be new: the listing of staged files, their records by kind, and topic messages.

    The messages come from any batch source with Kafka's columns, such as
    :func:`tenantflow.sources.topics.read_topic_kafka`. All of it may have been
    seen before; the ingest takes what is new.
    """

    staged: DataFrame
    rows: dict[str, DataFrame]
    messages: DataFrame

    @classmethod
    def in_tables(cls, t: Tables) -> Waiting:
        return cls(t.staged_files, {"reviews": t.review_rows, "sensors": t.sensor_rows}, t.topic_messages)

    @classmethod
    def in_folder(cls, staging_dir: str, profiles_raw: DataFrame, messages_df: DataFrame) -> Waiting:
        """CSV files as they lie in a staging folder."""
        from tenantflow.sources.staging import list_staged_files, read_staged_records
        listing = list_staged_files(messages_df.sparkSession, staging_dir)
        accepted = admission.accepted_files(listing, profiles_raw)
        return cls(listing, {kind: read_staged_records(messages_df.sparkSession, staging_dir, accepted, kind) for kind in KIND_STORED}, messages_df)


class Store(Protocol):
    """Where the tenants' collections are."""

    def append(self, rows: DataFrame, profiles_raw: DataFrame, run_id: str) -> dict[str, Exception]:
        """Add rows once to the collection of their ``tenant`` and ``mode``, also when the run is repeated; returns errors by tenant."""

    def stored(self, profiles_raw: DataFrame, run_id: str, mode: str) -> DataFrame:
        """``tenant, file_id, topic`` of each row that the run has added."""


@dataclass
class FolderStore:
    """Collections as Parquet folders ``<root>/<database>/<collection>``."""

    root: str
    shards: int = 8

    def append(self, rows: DataFrame, profiles_raw: DataFrame, run_id: str) -> dict[str, Exception]:
        spark = rows.sparkSession
        add = lambda some: place_rows(spark, gather_rows(some, profiles_raw, self.root, self.shards), profiles_raw, self.root, run_id)
        try:
            return add(rows)
        except Exception:
            failed: dict[str, Exception] = {}  # some tenant's rows stop the common write, so each gets its own
            for (tenant,) in profiles_raw.select("tenant").collect():
                try:
                    failed |= add(rows.filter(F.col("tenant") == tenant))
                except Exception as error:
                    failed[tenant] = error
            return failed

    def stored(self, profiles_raw: DataFrame, run_id: str, mode: str) -> DataFrame:
        spark = profiles_raw.sparkSession
        return reduce(DataFrame.unionByName, [read_store(spark, profiles_raw, self.root, kind, mode, run_id).select("tenant", "file_id", "topic")
                                              for kind in KIND_STORED])


@dataclass
class MongoStore:
    """Collections of a MongoDB database (needs its Spark connector; not tested).

    Documents are replaced by an id made from their position, so a repeated run
    adds none.
    """

    options: dict[str, str] = field(default_factory=dict)

    def _places(self, profiles_raw: DataFrame, mode: str) -> list[tuple[str, str, str]]:
        return [tuple(r) for r in profiles_raw.select("tenant", f"{mode}_database", "collection").collect()]

    def append(self, rows: DataFrame, profiles_raw: DataFrame, run_id: str) -> dict[str, Exception]:
        failed: dict[str, Exception] = {}
        for mode, (tenant, database, collection) in [(m, place) for m in MODES for place in self._places(profiles_raw, m)]:
            try:
                own = rows.filter((F.col("tenant") == tenant) & (F.col("mode") == mode)).drop("mode").withColumn("run_id", F.lit(run_id))
                write_mongo(own, database, collection, list(POSITION), self.options)
            except Exception as error:
                failed[tenant] = error
        return failed

    def stored(self, profiles_raw: DataFrame, run_id: str, mode: str) -> DataFrame:
        spark = profiles_raw.sparkSession
        read = lambda d, c: spark.read.format("mongodb").options(**self.options).option("database", d).option("collection", c) \
            .schema("tenant string, file_id bigint, topic string, run_id string").load()
        return reduce(DataFrame.unionByName, [read(d, c).filter(F.col("run_id") == run_id).drop("run_id")
                                              for _, d, c in self._places(profiles_raw, mode)])


def run_of(run_id: str) -> F.Column:
    """Name of a tenant's part of a run."""
    return F.concat(F.lit(f"{run_id}."), F.coalesce("tenant", F.lit(NOBODY)))


def commit_waiting(waiting: Waiting, profiles_raw: DataFrame, root: str, staging_dir: str | None = None) -> None:
    """Commit all new file versions and offset ranges as a run, a part for each tenant."""
    spark = profiles_raw.sparkSession
    taken = read_table_or_empty(spark, os.path.join(root, TAKEN), TAKEN_SCHEMA)
    files = new_versions(routed_files(waiting.staged, profiles_raw, staging_dir), taken.filter("file_id IS NOT NULL")) \
        .withColumns({"mode": F.lit("batch"), "bytes": F.col("length")})
    seen = taken.filter("topic IS NOT NULL")
    upto = seen.groupBy("topic", "partition").agg((F.max("hi") + 1).alias("next"))
    before = seen.groupBy("topic").agg(F.sum("messages").alias("before"))
    # One row per topic partition goes to the messages, so no message moves.
    ranges = waiting.messages.select("topic", "partition", "offset", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")) \
        .join(F.broadcast(upto), ["topic", "partition"], "left").filter(F.col("offset") >= F.coalesce("next", F.lit(0))) \
        .groupBy("topic", "partition").agg(
            F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("messages"), F.sum("size").alias("bytes")) \
        .join(before, "topic", "left").join(topic_routes(profiles_raw).drop("quota"), "topic", "left")
    new = files.unionByName(ranges, allowMissingColumns=True).withColumn("before", F.coalesce("before", F.lit(0)))
    columns = [c.split()[0] for c in TAKEN_SCHEMA.split(", ")][:-1]
    write_run(new.select(columns), os.path.join(root, TAKEN), run_of(new_run_id("platform")))


def judged_messages(messages_df: DataFrame, ranges: DataFrame, profiles_raw: DataFrame) -> DataFrame:
    """The messages in ``ranges`` with their tenant, mode, kind and whether they are over the quota."""
    mine = messages_df.join(ranges.select("topic", "partition", "lo", "hi", "tenant", "mode", "kind"), ["topic", "partition"]) \
        .filter(F.col("offset").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
    quota = topic_routes(profiles_raw).filter("mode = 'stream'").select("topic", "quota")
    left = ranges.filter("mode = 'stream'").select("tenant", "topic", "before").distinct().join(quota, "topic") \
        .select("tenant", (F.col("quota") - F.col("before")).alias("left"))
    return messages.within_quota(mine, left, F.col("mode") == "stream")


def finish_run(waiting: Waiting, profiles_raw: DataFrame, root: str, store: Store, run_id: str, tenants: list[str],
               own: dict[str, TenantFunction] | None = None) -> dict[str, Exception]:
    """Store, quarantine and log what the run has committed for ``tenants``; returns errors by tenant."""
    spark, started = profiles_raw.sparkSession, time.time()
    taken = read_table_or_empty(spark, os.path.join(root, TAKEN), TAKEN_SCHEMA).filter(F.col("run_id").isin(*[f"{run_id}.{t}" for t in tenants]))
    files, ranges = taken.filter("file_id IS NOT NULL"), taken.filter("topic IS NOT NULL")
    accepted = files.filter("accepted")
    judged = judged_messages(waiting.messages, ranges, profiles_raw)
    parsed = {kind: messages.parse_fields(judged.filter(F.col("kind") == kind), kind) for kind in KIND_STORED}
    failed: dict[str, Exception] = {}
    for kind, fields in parsed.items():
        flat = messages.flatten_struct(fields.filter(~F.col("over")), kind)
        rows = tenant_transform(flat, kind, keep=("tenant", "mode", *messages.POSITION), own=own)
        complete = records.complete_records(waiting.rows[kind], accepted, kind).withColumn("mode", F.lit("batch"))
        of_files = tenant_transform(complete, kind, keep=("tenant", "mode", "file_id", "line_no"), own=own)
        failed |= store.append(of_files.unionByName(rows, allowMissingColumns=True), profiles_raw, run_id)

    good = ~F.coalesce("tenant", F.lit(NOBODY)).isin(*failed)
    # A list of one reason or none: a filter would parse each message once more.
    reason = F.explode(F.array_compact(F.array(messages.lost_reason(F.col("over")))))
    rejected = judged.select("tenant", *messages.POSITION, reason.alias("reason"))
    outcome = outcomes.file_outcomes(waiting.rows, files)
    lost = outcome.filter("outcome <> 'stored'").select("tenant", "file_id", "line_no", F.col("outcome").alias("reason"))
    write_quarantine(rejected.unionByName(lost, allowMissingColumns=True).filter(good), F.when(F.col("file_id").isNull(), "message").otherwise("file"), root, run_of(run_id))

    stored = reduce(DataFrame.unionByName, [store.stored(profiles_raw, run_id, mode).withColumn("mode", F.lit(mode)) for mode in MODES])
    # By now every record is stored or in quarantine, so these two are counted instead of reading all records again.
    quarantined = read_table_or_empty(spark, os.path.join(root, "quarantine"), "file_id bigint, tenant string, run_id string") \
        .filter(F.col("run_id").isin(*[f"{run_id}.{t}" for t in tenants]) & F.col("file_id").isNotNull()) \
        .select("tenant", "file_id", F.lit(None).cast("string").alias("topic"), F.lit("batch").alias("mode"))
    if failed:  # nothing of a failed tenant is in quarantine, and some of its records may be stored
        of_failed = outcome.filter(~good).select("tenant", "file_id", F.lit(None).cast("string").alias("topic"), F.lit("batch").alias("mode"))
        stored, quarantined = stored.filter(good), quarantined.unionByName(of_failed)
    totals = stored.withColumn("stored", F.lit(1)).unionByName(quarantined.withColumn("stored", F.lit(0))) \
        .groupBy("mode", "file_id", "topic").agg(F.count(F.lit(1)).alias("records"), F.sum("stored").alias("total")).drop("mode")
    of_files = accepted.select("tenant", "mode", F.col("path").alias("source"), "file_id", "topic", F.lit(None).cast("bigint").alias("messages"), "bytes")
    of_topics = ranges.filter("tenant IS NOT NULL").groupBy("tenant", "mode", "topic").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")) \
        .select("tenant", "mode", F.col("topic").alias("source"), F.lit(None).cast("bigint").alias("file_id"), "topic", "messages", "bytes")
    sources = of_files.unionByName(of_topics)
    counted = sources.join(totals, [sources[c].eqNullSafe(totals[c]) for c in ("file_id", "topic")], "left") \
        .select(*[sources[c] for c in sources.columns], F.coalesce("messages", "records").alias("read"), "total")
    stamp = (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)).strftime("%Y%m%d_%H%M%S")
    logs = topic_routes(profiles_raw).select("tenant", "mode", F.concat("mode", F.lit("_log_"), "topic", F.lit(".csv")).alias("log_name"))
    none = F.lit(0).cast("bigint")
    lines = counted.join(logs, ["tenant", "mode"]).select(
        "tenant", "mode", "log_name", "source", "file_id", F.coalesce("read", none).alias("read"), F.coalesce("total", none).alias("total"), "bytes",
        F.lit(stamp).alias("stamp"), F.lit(0).alias("sleep"), F.lit(1).alias("chunk"), F.lit((time.time() - started) / 60).alias("exec_minutes"))
    log = os.path.join(root, "run_log")
    write_run(lines.filter(good).withColumn("status", F.lit("ok")), log, run_of(run_id))
    if failed:
        write_run(lines.filter(~good).withColumns({"total": none, "status": F.lit("failed")}), log, run_of(new_run_id(f"failed-{run_id}")))
    moves = admission.archive_moves(accepted, stamp).join(accepted.select("tenant", "file_id", "path", "length", "modification_time"), "file_id")
    write_run(moves.filter(good), os.path.join(root, LEDGER), run_of(run_id))
    ended = spark.createDataFrame([(t,) for t in tenants if t not in failed], "tenant string")
    write_run(ended.withColumn("finished", F.current_timestamp()), os.path.join(root, DONE), run_of(run_id))
    return failed


def ingest_platform(waiting: Waiting, profiles_raw: DataFrame, root: str, store: Store | None = None,
                    staging_dir: str | None = None, move: bool = True,
                    own: dict[str, TenantFunction] | None = None) -> dict[str, Exception]:
    """Ingest all that waits for every tenant; returns the errors of tenants that failed.

    Rows go to the tenants' batch and stream collections in ``store`` (folders
    below ``root`` by default), all else to ``<root>/quarantine``, a line per
    file and topic to ``<root>/run_log``. Tenants in ``own`` have their rows
    reshaped by functions of their own, those of files and topics alike. Runs that a stop or an error left open
    are finished first, then what is new is taken. At the end the ingested files
    move to ``processed/``, so that only waiting and rejected ones stay. One
    call at a time may run on a root.
    """
    spark = profiles_raw.sparkSession
    store = store or FolderStore(root)
    failed: dict[str, Exception] = {}

    def finish_open(known: set[str]) -> set[str]:
        waits = set(unfinished_runs(spark, os.path.join(root, TAKEN), os.path.join(root, DONE)))
        runs = defaultdict(list)
        for part in sorted(waits - known):
            runs[part.split(".", 1)[0]].append(part.split(".", 1)[1])
        for run_id, tenants in runs.items():
            failed.update(finish_run(waiting, profiles_raw, root, store, run_id, tenants, own))
        return waits

    tried = finish_open(set())
    commit_waiting(waiting, profiles_raw, root, staging_dir)
    finish_open(tried)
    if move:
        finish_moves(spark, root, LEDGER, DONE, LEDGER_SCHEMA)
    return failed


def run_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines in the run log below ``root``."""
    return read_table_or_empty(spark, os.path.join(root, "run_log"), RUN_LOG_SCHEMA)
