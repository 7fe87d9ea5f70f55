"""Writing pipelines: store, quarantine, log and archive, exact over restarts.

Each run commits its input first: the file versions or offset ranges that it
takes. A run that stops is finished with just that input before the next one
starts, and every write replaces or skips what its first attempt wrote. So a
record is stored, quarantined and published once, whatever arrives meanwhile.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.operators import admission, messages, outcomes, records
from tenantflow.operators.ranking import sequence_number
from tenantflow.plans.moves import finish_moves
from tenantflow.plans.store import (new_run_id, read_store, runs_of, store_rows, unfinished_runs,
                                    write_quarantine, write_run)
from tenantflow.profiles import tenant_transform
from tenantflow.streaming.sinks import read_table_or_empty

LEDGER_SCHEMA = ("file_id bigint, path string, length bigint, modification_time timestamp, "
                 "source string, destination string, run_id string")
FILES_SCHEMA = ("file_id bigint, path string, name string, length bigint, modification_time timestamp, "
                "tenant string, kind string, extra_name string, accepted boolean, run_id string")
RUN_LOG_SCHEMA = ("file_id bigint, log_name string, stamp string, sleep int, chunk int, total bigint, "
                  "exec_minutes double, status string, tenant string, mode string, source string, read bigint, "
                  "bytes bigint, run_id string")
RANGES_SCHEMA = "topic string, partition int, lo bigint, hi bigint, run_id string"
OFFSETS_SCHEMA = "topic string, partition int, next_offset bigint, run_id string"


def write_mongo(df: DataFrame, database: str, collection: str, id_cols: list[str],
                options: dict[str, str] | None = None) -> None:
    """Upsert rows into a MongoDB collection (needs the MongoDB Spark connector).

    Each document's ``_id`` is built from ``id_cols`` (file_id and line_no for
    records, topic, partition and offset for messages), and the write replaces
    by ``_id``, so a replayed run or micro-batch rewrites the same documents
    instead of adding copies. Repeated records keep their own ids.
    """
    df.withColumn("_id", F.concat_ws(":", *[F.col(c).cast("string") for c in id_cols])) \
        .write.format("mongodb").mode("append") \
        .option("database", database).option("collection", collection) \
        .option("operationType", "replace").option("idFieldList", "_id") \
        .options(**(options or {})).save()


def read_ledger(spark: SparkSession, root: str, name: str = "archive_ledger") -> DataFrame:
    return read_table_or_empty(spark, os.path.join(root, name), LEDGER_SCHEMA)


def new_versions(files: DataFrame, taken: DataFrame) -> DataFrame:
    """File versions not in ``taken``, and rejected ones that are accepted now.

    A version that was accepted once is never new again, whatever the tenant's
    profile says later: its records are stored.
    """
    version = ["path", "length", "modification_time"]
    return files.join(taken.select(*version, "accepted"), [*version, "accepted"], "left_anti") \
        .join(taken.filter("accepted").select(version), version, "left_anti")


def over_new_files(spark: SparkSession, files: DataFrame, root: str, job: str,
                   work: Callable[[str, DataFrame], None]) -> str:
    """Call ``work(run_id, files)`` on the file versions that ``job`` has not taken yet; returns the run id.

    A run that stopped earlier is finished first. A rejected version is taken
    again once it is accepted.
    """
    taken, done = os.path.join(root, f"{job}_files"), os.path.join(root, f"{job}_runs")

    def run(run_id: str) -> None:
        work(run_id, read_table_or_empty(spark, taken, FILES_SCHEMA).filter(F.col("run_id") == run_id).drop("run_id"))
        write_run(spark.range(1).select(F.current_timestamp().alias("finished")), done, run_id)

    for stopped in unfinished_runs(spark, taken, done):
        run(stopped)
    new = new_versions(files, read_table_or_empty(spark, taken, FILES_SCHEMA))
    run_id = new_run_id(job)
    write_run(new, taken, run_id)
    if run_id in runs_of(spark, taken):
        run(run_id)
    return run_id


def routed_files(staged: DataFrame, profiles_raw: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Staged files that belong to a tenant, accepted or not."""
    return admission.file_verdicts(staged, profiles_raw, staging_dir).filter(F.col("tenant").isNotNull()) \
        .select("file_id", "path", "name", "length", "modification_time", "tenant", "kind", "extra_name", "accepted")


def batch_log_names(profiles_raw: DataFrame) -> DataFrame:
    """Each tenant's log of batch runs."""
    return profiles_raw.select("tenant", F.concat(F.lit("batch_log_"), "batch_topic", F.lit(".csv")).alias("log_name"))


def log_and_plan_moves(spark: SparkSession, root: str, run_id: str, accepted: DataFrame, totals: DataFrame,
                    log_names: DataFrame, started: float, ledger: str) -> None:
    """One run-log line per file, then the ledger of moves.

    A restarted run that has its ledger keeps it, and with it the archive names.
    """
    if run_id not in runs_of(spark, os.path.join(root, ledger)):
        stamp = write_log(root, run_id, accepted, totals, log_names, started, "ok")
        moves = admission.archive_moves(accepted, stamp) \
            .join(accepted.select("file_id", "path", "length", "modification_time"), "file_id")
        write_run(moves, os.path.join(root, ledger), run_id)


def write_log(root: str, run_id: str, files: DataFrame, totals: DataFrame, log_names: DataFrame,
              started: float, status: str) -> str:
    """Append a line per file to ``<root>/run_log``; returns the stamp of the run's end."""
    stamp = (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)).strftime("%Y%m%d_%H%M%S")
    lines = files.select("file_id", "tenant").join(totals, "file_id", "left").join(log_names, "tenant") \
        .select("file_id", "log_name", F.lit(stamp).alias("stamp"), F.lit(0).alias("sleep"), F.lit(1).alias("chunk"),
                F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                F.lit((time.time() - started) / 60.0).alias("exec_minutes"), F.lit(status).alias("status"))
    write_run(lines, os.path.join(root, "run_log"), run_id)
    return stamp


def ingest_staged_files(spark: SparkSession, staged: DataFrame, profiles_raw: DataFrame,
                        review_rows: DataFrame, sensor_rows: DataFrame, root: str, shards: int = 8,
                        staging_dir: str | None = None, archive: bool = True) -> dict:
    """Batch-ingest new staged files into the tenants' batch collections.

    Writes ``<root>/<batch_database>/<collection>``, ``<root>/quarantine``
    (incomplete records, and given records of rejected files),
    ``<root>/run_log`` (one line per accepted file) and
    ``<root>/archive_ledger`` (where each file is archived). If the rows cannot
    be stored, the log says 'failed', the error is raised and the next call
    finishes the run. Returns the run id.
    """
    log_names = batch_log_names(profiles_raw)
    rows_of = {"reviews": review_rows, "sensors": sensor_rows}

    def work(run_id: str, files: DataFrame) -> None:
        started = time.time()
        accepted = files.filter("accepted")
        try:
            for kind, rows in rows_of.items():
                complete = records.complete_records(rows, accepted, kind)
                stored = records.store_reviews(complete) if kind == "reviews" else records.store_sensors(complete)
                store_rows(stored, profiles_raw, root, run_id, shards=shards)
        except Exception:
            nothing = accepted.select("file_id", F.lit(0).alias("total"))
            write_log(root, new_run_id(f"failed-{run_id}"), accepted, nothing, log_names, started, "failed")
            raise
        rejected = outcomes.file_outcomes(rows_of, files).filter("outcome <> 'stored'").withColumnRenamed("outcome", "reason")
        write_quarantine(rejected, "file", root, run_id)
        written = read_store(spark, profiles_raw, root, "reviews", run_id=run_id).select("file_id") \
            .unionByName(read_store(spark, profiles_raw, root, "sensors", run_id=run_id).select("file_id"))
        totals = written.groupBy("file_id").agg(F.count(F.lit(1)).alias("total"))
        log_and_plan_moves(spark, root, run_id, accepted, totals, log_names, started, "archive_ledger")

    run_id = over_new_files(spark, routed_files(staged, profiles_raw, staging_dir), root, "ingest", work)
    if archive:
        finish_moves(spark, root, "archive_ledger", "ingest_runs", LEDGER_SCHEMA)
    return {"run_id": run_id}


def publish_messages(complete: DataFrame, kind: str, profiles_raw: DataFrame, partitions: int = 3,
                     base_offsets: DataFrame | None = None) -> DataFrame:
    """Messages for complete records of ``kind``; see :func:`publish_all`."""
    return publish_all({kind: complete}, profiles_raw, partitions, base_offsets)


def publish_all(complete_by_kind: dict[str, DataFrame], profiles_raw: DataFrame, partitions: int = 3,
                base_offsets: DataFrame | None = None) -> DataFrame:
    """Messages for complete records on each tenant's stream topic, with gap-free offsets.

    The payload names the input columns as in the file header, with the
    sensor device column written ``dev_id``. Records are spread over
    ``partitions`` by a hash of their position; offsets continue after
    ``base_offsets`` (topic, partition, next_offset) in arrival order
    (file time, path, file_id, line_no). All kinds are numbered in one pass.
    """
    enc = None
    for kind, complete in complete_by_kind.items():
        part = records.encode_records(complete, kind, rename_aliases=True) \
            .select("tenant", "file_id", "line_no", "payload", "modification_time", "path")
        enc = part if enc is None else enc.unionByName(part)
    topics = profiles_raw.select("tenant", F.col("stream_topic").alias("topic"))
    msgs = enc.join(topics, "tenant") \
        .withColumn("partition", F.pmod(F.xxhash64("file_id", "line_no"), F.lit(partitions)).cast("int"))
    ranked = sequence_number(msgs, ["topic", "partition"], ["modification_time", "path", "file_id", "line_no"], "_r", few_groups=True)
    if base_offsets is not None:
        ranked = ranked.join(F.broadcast(base_offsets), ["topic", "partition"], "left")  # one row per topic partition
    else:
        ranked = ranked.withColumn("next_offset", F.lit(0).cast("bigint"))
    return ranked.select("file_id", "line_no", "tenant", "topic", "partition",
                         (F.coalesce("next_offset", F.lit(0)) + F.col("_r") - 1).alias("offset"),
                         F.lit(None).cast("binary").alias("key"), "payload")


def write_topic(messages: DataFrame, path: str, run_id: str) -> None:
    """Append published messages to the topic log table (value as UTF-8 bytes).

    The write commits as a whole before the call returns, which is the flush:
    a run reports success only after every message is in the log.
    """
    log = messages.select("topic", "partition", "offset", "key", F.encode("payload", "UTF-8").alias("value"),
                          F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    write_run(log, path, run_id, ("topic",))


def write_topic_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Publish messages to Kafka (needs the Kafka connector and ``kafka.bootstrap.servers``).

    Spark's Kafka sink writes topic, key and value; the broker assigns
    partitions and offsets, and the write returns after every record is acked.
    """
    messages.select("topic", "key", F.encode("payload", "UTF-8").alias("value")) \
        .write.format("kafka").options(**options).save()


def feed_stream_topics(spark: SparkSession, staged: DataFrame, profiles_raw: DataFrame,
                       review_rows: DataFrame, sensor_rows: DataFrame, root: str,
                       staging_dir: str | None = None, partitions: int = 3, archive: bool = True) -> dict:
    """Publish complete records of new accepted files to the tenants' stream topics.

    One message per complete record, offsets continuing the topic log at
    ``<root>/topics``; then one run-log line per file (rows published) and the
    feed ledger. A feed that stopped publishes the same messages at the same
    offsets when it goes on.
    """
    log_names = profiles_raw.select("tenant", F.concat(F.lit("stream_log_"), "stream_topic", F.lit(".csv")).alias("log_name"))
    topic_path = os.path.join(root, "topics")

    def work(run_id: str, files: DataFrame) -> None:
        started = time.time()
        log = read_table_or_empty(spark, topic_path, "partition int, offset bigint, run_id string, topic string")
        base = log.filter(F.col("run_id") != run_id).groupBy("topic", "partition") \
            .agg((F.max("offset") + 1).alias("next_offset"))
        msgs = publish_all({"reviews": records.complete_records(review_rows, files, "reviews"),
                            "sensors": records.complete_records(sensor_rows, files, "sensors")},
                           profiles_raw, partitions, base).persist()
        write_topic(msgs, topic_path, run_id)
        totals = msgs.groupBy("file_id").agg(F.count(F.lit(1)).alias("total"))
        log_and_plan_moves(spark, root, run_id, files, totals, log_names, started, "feed_ledger")
        msgs.unpersist()

    files = routed_files(staged, profiles_raw, staging_dir).filter("accepted")
    run_id = over_new_files(spark, files, root, "feed", work)
    if archive:
        finish_moves(spark, root, "feed_ledger", "feed_runs", LEDGER_SCHEMA)
    return {"run_id": run_id}


def ingest_staging_folder(spark: SparkSession, staging_dir: str, profiles_raw: DataFrame, root: str,
                          shards: int = 8, archive: bool = True) -> dict:
    """List a real staging folder, read the accepted CSV files and run the batch ingest."""
    from tenantflow.sources.staging import list_staged_files, read_staged_records
    listing = list_staged_files(spark, staging_dir).persist()
    accepted = admission.accepted_files(listing, profiles_raw)
    reviews = read_staged_records(spark, staging_dir, accepted, "reviews")
    sensors = read_staged_records(spark, staging_dir, accepted, "sensors")
    try:
        return ingest_staged_files(spark, listing, profiles_raw, reviews, sensors, root, shards,
                                   archive=archive)
    finally:
        listing.unpersist()


def read_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Next offset to read per topic partition, from all finished batch-topic runs."""
    return read_table_or_empty(spark, os.path.join(root, "topic_offsets"), OFFSETS_SCHEMA) \
        .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def kafka_starting_offsets(offsets: DataFrame) -> str:
    """The ``startingOffsets`` JSON for Spark's Kafka source from the offsets ledger.

    The ledger has one row per topic partition, so collecting it is bounded
    by the number of partitions, not by the data.
    """
    import json
    plan: dict[str, dict[str, int]] = {}
    for r in offsets.collect():
        plan.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    return json.dumps(plan)


def ingest_batch_topics(spark: SparkSession, messages_df: DataFrame, profiles_raw: DataFrame, root: str) -> dict:
    """Store the new messages of every tenant's batch topic, then record the offsets read.

    A run commits its offset ranges first and reads only those. Well-formed
    messages go to ``<root>/<batch_database>/<collection>``, malformed ones to
    ``<root>/quarantine``; the next offsets are written last.
    """
    taken, done = os.path.join(root, "topic_ranges"), os.path.join(root, "topic_offsets")
    routed = messages.routed_messages(messages_df, profiles_raw, mode="batch")

    def run(run_id: str) -> None:
        ranges = read_table_or_empty(spark, taken, RANGES_SCHEMA).filter(F.col("run_id") == run_id).drop("run_id")
        msgs = routed.join(ranges, ["topic", "partition"]).filter(F.col("offset").between(F.col("lo"), F.col("hi"))) \
            .drop("lo", "hi")
        malformed = []
        for kind in ("reviews", "sensors"):
            parsed = messages.parse_fields(msgs.filter(F.col("kind") == kind), kind)
            store_rows(messages.store_messages(messages.flatten_struct(parsed, kind), kind), profiles_raw, root, run_id)
            malformed.append(parsed.filter("malformed").select("tenant", "topic", "partition", "offset",
                                                               F.lit("malformed").alias("reason")))
        write_quarantine(malformed[0].unionByName(malformed[1]), "message", root, run_id)
        write_run(ranges.select("topic", "partition", (F.col("hi") + 1).alias("next_offset")), done, run_id)

    for stopped in unfinished_runs(spark, taken, done):
        run(stopped)
    new = routed.join(read_offsets(spark, root), ["topic", "partition"], "left") \
        .filter(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0)))
    run_id = new_run_id("topics")
    write_run(new.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")), taken, run_id)
    if run_id in runs_of(spark, taken):
        run(run_id)
    return {"run_id": run_id}


def feed_staging_folder(spark: SparkSession, staging_dir: str, profiles_raw: DataFrame, root: str,
                        archive: bool = True) -> dict:
    """List a real staging folder, read the accepted CSV files and publish them to the stream topics."""
    from tenantflow.sources.staging import list_staged_files, read_staged_records
    listing = list_staged_files(spark, staging_dir).persist()
    accepted = admission.accepted_files(listing, profiles_raw)
    try:
        return feed_stream_topics(spark, listing, profiles_raw, read_staged_records(spark, staging_dir, accepted, "reviews"),
                                  read_staged_records(spark, staging_dir, accepted, "sensors"), root, archive=archive)
    finally:
        listing.unpersist()


def write_quality_tables(spark: SparkSession, reviews_raw: DataFrame, sensors_stored: DataFrame,
                         root: str, run_id: str, minimum: float = 1.0) -> None:
    """Write each record's score and failed rules, and the admitted records, for run ``run_id``.

    ``<root>/quality_flags`` holds score, errors and admitted for every
    batch-stored record; ``<root>/quality_checked/<kind>`` holds the stored
    columns of admitted records only, with their score. Both are replaced
    when the same run is written again.
    """
    from tenantflow.operators import quality
    review_flags = quality.score_rules(reviews_raw, quality.review_rules(
        F.col("listing_id"), F.col("id"), F.col("reviewer_id"), F.col("date"), F.col("comments")), minimum)
    sensor_flags = quality.score_rules(sensors_stored, quality.sensor_rules(), minimum)
    cols = ["tenant", "file_id", "line_no", "score", "errors", "admitted"]
    write_run(review_flags.select(*cols).unionByName(sensor_flags.select(*cols)),
              os.path.join(root, "quality_flags"), run_id, ("tenant",))
    checked_reviews = tenant_transform(review_flags.filter("admitted"), "reviews",
                                       keep=("tenant", "file_id", "line_no", "score"))
    write_run(checked_reviews, os.path.join(root, "quality_checked", "reviews"), run_id, ("tenant",))
    write_run(sensor_flags.filter("admitted").drop("errors", "admitted"),
              os.path.join(root, "quality_checked", "sensors"), run_id, ("tenant",))
