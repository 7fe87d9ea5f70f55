"""Jobs over a folder of input tables, one function per report or pipeline step.

Every job takes ``(spark, folder)``: ``folder`` holds the platform's input
tables as Parquet (``tenant_profiles``, ``staged_files``, ``review_rows``,
``sensor_rows``, ``topic_messages``, ``run_log``). Each returns a lazy
DataFrame; the caller decides whether to collect, write or stream it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.functions.text import run_stamp as stamp_of
from tenantflow.operators import admission, analytics, batteries, merged, messages, outcomes, quality, records, runlog
from tenantflow.plans import compaction, platform, stored
from tenantflow.plans.batch import RUN_LOG_SCHEMA, ingest_staged_files, publish_all, publish_messages
from tenantflow.plans.replay import quarantine_replay as replay
from tenantflow.plans.store import shard_of
from tenantflow.profiles import REVIEW_COLUMNS, REVIEW_STORED, SENSOR_STORED, load_profiles
from tenantflow.profiles import tenant_transform as reshape
from tenantflow.sources.topics import topic_scan_batch as scan_topic
from tenantflow.sources.topics import topic_stream
from tenantflow.streaming import jobs as stream_jobs
from tenantflow.streaming import silences
from tenantflow.streaming.ingest import run_stream_ingest, stored_stream_rows
from tenantflow.streaming.sinks import read_table_or_empty, run_folder
from tenantflow.sources.tables import Tables

DEFAULT_STAMP = "20240401_120000"


# --- profiles and admission -------------------------------------------------

def tenant_profile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tenant profiles from the written contracts."""
    return load_profiles(Tables(spark, folder).tenant_profiles)


def route_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant of each visible staged file, by case-sensitive name prefix."""
    t = Tables(spark, folder)
    return admission.route_by_prefix(t.staged_files, t.tenant_profiles).select("file_id", "name", "tenant")


def check_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each visible staged file name ends in lower-case '.csv'."""
    return admission.check_extension(Tables(spark, folder).staged_files)


def check_header(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each routed file's first line starts with its tenant's header."""
    t = Tables(spark, folder)
    return admission.check_header(t.staged_files, t.tenant_profiles)


def check_size(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each routed file is within its tenant's size cap."""
    t = Tables(spark, folder)
    return admission.check_size(t.staged_files, t.tenant_profiles)


def admit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant, verdict and first failing reason of every visible staged file."""
    t = Tables(spark, folder)
    return admission.admit_files(t.staged_files, t.tenant_profiles)


def admission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per tenant and admission outcome."""
    t = Tables(spark, folder)
    return admission.admission_summary(t.staged_files, t.tenant_profiles)


def archive_name(spark: SparkSession, folder: str, stamp: str = DEFAULT_STAMP) -> DataFrame:
    """Archived name (stem, run stamp, extension) of every visible staged file."""
    return admission.archive_names(Tables(spark, folder).staged_files, stamp)


def archive_processed(spark: SparkSession, folder: str, stamp: str = DEFAULT_STAMP) -> DataFrame:
    """Planned moves of accepted files into processed/ (the archive ledger rows)."""
    return admission.archive_moves(stored.accepted(Tables(spark, folder)), stamp)


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Run stamp yyyyMMdd_HHmmss (UTC) of each staged file's modification time."""
    return Tables(spark, folder).staged_files.select("file_id", stamp_of(F.col("modification_time")).alias("stamp"))


# --- records -----------------------------------------------------------------

def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Review records with missing-value tokens and empty fields turned into nulls."""
    return records.null_tokens(Tables(spark, folder).review_rows)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Review records whose every input column holds a value."""
    t = Tables(spark, folder)
    return records.drop_incomplete(t.review_rows, t.staged_files)


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Composite review key of every review record."""
    return records.review_keys(Tables(spark, folder).review_rows)


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor records without the epoch-millisecond time column."""
    return records.drop_column(Tables(spark, folder).sensor_rows, "time")


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor records with readable_time renamed to time."""
    return records.rename_column(Tables(spark, folder).sensor_rows).select("file_id", "line_no", "time")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor records reshaped to the eight stored columns."""
    return records.project_columns(Tables(spark, folder).sensor_rows)


def batch_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows the batch file job stores (see plans.batch for the writing job)."""
    return stored.batch_reviews(Tables(spark, folder))


def batch_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor rows the batch file job stores (see plans.batch for the writing job)."""
    return stored.batch_sensors(Tables(spark, folder))


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records per accepted file (zero included)."""
    t = Tables(spark, folder)
    return records.rows_per_file(stored.accepted(t), stored.complete_all(t))


def running_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of complete records within each accepted file."""
    return records.running_progress(stored.complete_all(Tables(spark, folder)))


def row_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's first N complete staged records in arrival order."""
    t = Tables(spark, folder)
    return records.row_quota(stored.complete_all(t), t.tenant_profiles)


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Complete review records encoded as JSON objects keyed by their file's header."""
    t = Tables(spark, folder)
    return records.encode_records(stored.complete_reviews(t), "reviews").select("file_id", "line_no", "payload")


# --- messages ----------------------------------------------------------------

def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Message values decoded as UTF-8 text."""
    return messages.decode_messages(Tables(spark, folder).topic_messages)


def route_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant and mode of every message's topic (null when unrouted)."""
    t = Tables(spark, folder)
    return messages.route_by_topic(t.topic_messages, t.tenant_profiles) \
        .select("topic", "partition", "offset", "tenant", "mode")


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of well-formed review messages as top-level columns."""
    flat = messages.flatten_struct(stored.parsed_messages(Tables(spark, folder), "reviews"), "reviews")
    return flat.select("topic", "partition", "offset", *REVIEW_COLUMNS)


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor messages parsed against the all-string schema, with a malformed flag."""
    return messages.json_parse(stored.parsed_messages(Tables(spark, folder), "sensors"))


def batch_topic_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows the batch topic job stores: well-formed messages of batch topics."""
    return stored.batch_topic(Tables(spark, folder), "reviews")


def batch_topic_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor rows the batch topic job stores: well-formed messages of batch topics."""
    return stored.batch_topic(Tables(spark, folder), "sensors")


def stream_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rank of every stream-topic message per tenant and its quota verdict."""
    return stored.quota_ranks(Tables(spark, folder)) \
        .select("tenant", "topic", "partition", "offset", "rank", "admitted")


def quota_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Quota, use, remainder, overflow and first over-quota time per tenant."""
    t = Tables(spark, folder)
    return messages.quota_usage(stored.quota_ranks(t), t.tenant_profiles)


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size statistics per topic."""
    return messages.message_size_stats(Tables(spark, folder).topic_messages)


def resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once per topic."""
    return messages.resend_report(Tables(spark, folder).topic_messages)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages trailing an earlier message of their partition by over ten minutes."""
    return messages.late_messages(Tables(spark, folder).topic_messages)


def stream_late_drops(spark: SparkSession, folder: str, delay: int = 600) -> DataFrame:
    """Messages an hourly report would drop under a watermark of ``delay`` seconds, to size that setting."""
    t = Tables(spark, folder)
    return messages.stream_late_drops(t.topic_messages, t.tenant_profiles, delay)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """JSON keys and value kinds producers send per topic."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return messages.payload_field_profile(Tables(spark, folder).topic_messages)


def periodic_report(spark: SparkSession, folder: str, period: str = "1 hour") -> DataFrame:
    """Messages, bytes, mean size and rate per tenant, mode and UTC hour (or another period)."""
    t = Tables(spark, folder)
    return messages.periodic_report(t.topic_messages, t.tenant_profiles, period)


def threshold_alerts(spark: SparkSession, folder: str, min_messages: int = 1) -> DataFrame:
    """Hours with too few stream messages per tenant, silent hours included."""
    t = Tables(spark, folder)
    return messages.threshold_alerts(t.topic_messages, t.tenant_profiles, min_messages)


# --- run log -----------------------------------------------------------------



def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes, seconds and rows per second of every logged run line."""
    return runlog.run_throughput(Tables(spark, folder).run_log)


def run_log_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct runs of both log layouts as typed rows with tenant and UTC end time."""
    t = Tables(spark, folder)
    return runlog.normalize_runs(t.run_log, t.tenant_profiles)


def tenant_log_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, failures, rows, time and rate per tenant and mode, tenant and platform."""
    t = Tables(spark, folder)
    return runlog.tenant_log_stats(runlog.normalize_runs(t.run_log, t.tenant_profiles))


def run_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose rate is far (3 MADs) from the median of their tenant and mode."""
    t = Tables(spark, folder)
    return runlog.run_rate_outliers(runlog.normalize_runs(t.run_log, t.tenant_profiles, keep_stamp=True))


def run_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learned run duration for every training run, with a held-out fifth."""
    t = Tables(spark, folder)
    return runlog.run_duration_model(runlog.normalize_runs(t.run_log, t.tenant_profiles, keep_stamp=True))


# --- stored rows of the message jobs ------------------------------------------

def stream_reviews_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of the review stream job, computed as one bounded query."""
    return stored.stream_stored(Tables(spark, folder), "reviews")


def stream_sensors_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of the sensor stream job, computed as one bounded query."""
    return stored.stream_stored(Tables(spark, folder), "sensors")


# --- reports over stored rows ---------------------------------------------------

def key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct shard keys and the heaviest key per tenant."""
    return analytics.key_skew(stored.batch_stored_keyed(Tables(spark, folder)))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct shard-key values per tenant (theta sketch)."""
    return analytics.approx_distinct_keys(stored.batch_stored_keyed(Tables(spark, folder)))


def store_hash_layout(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Shard of each batch-stored row from a hash of its tenant's shard key."""
    keyed = stored.batch_stored_keyed(Tables(spark, folder))
    return keyed.withColumn("shard", shard_of(F.col("key_value"), n))


def hot_keys_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor tenant's ten devices with most stored readings."""
    return analytics.hot_keys_topk(stored.batch_sensors(Tables(spark, folder)))


def device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and first and last valid reading time per device."""
    return analytics.device_activity(stored.batch_sensors(Tables(spark, folder)))


def listing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, reviewers and first and last valid date per listing."""
    return analytics.listing_activity(stored.complete_reviews(Tables(spark, folder)))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that repeat another stored row of the same tenant."""
    t = Tables(spark, folder)
    rev = analytics.duplicate_rows_report(stored.batch_reviews(t), list(REVIEW_STORED))
    sen = analytics.duplicate_rows_report(stored.batch_sensors(t), list(SENSOR_STORED))
    return rev.unionByName(sen)


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Review keys shared by stored rows with different content."""
    t = Tables(spark, folder)
    cols = ["tenant", *REVIEW_STORED]
    rows = stored.batch_reviews(t).select(*cols) \
        .unionByName(stored.batch_topic(t, "reviews").select(*cols)) \
        .unionByName(stored.stream_stored(t, "reviews").select(*cols))
    return analytics.key_collisions(rows)


def tenant_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per tenant, mode and UTC day, for billing."""
    t = Tables(spark, folder)
    batch = stored.complete_all(t).select("tenant", F.lit("batch").alias("mode"),
                                          F.col("modification_time").alias("ts"))
    stream = stored.stream_flat_all(t).select("tenant", F.lit("stream").alias("mode"),
                                              F.col("timestamp").alias("ts"))
    return analytics.tenant_usage_daily(batch.unionByName(stream))


def ingest_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay quantiles between reading and message time."""
    flat = messages.flatten_struct(stored.parsed_messages(Tables(spark, folder), "sensors"), "sensors")
    instant = analytics.parse_iso_micros(F.col("readable_time"))
    delays = flat.filter(instant.isNotNull()).select(
        "tenant", "mode", ((F.unix_micros("timestamp") - F.unix_micros(instant)) / 1000.0).alias("delay_ms"))
    return analytics.ingest_latency_quantiles(delays)


def approx_hot_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter devices per sensor tenant from one bounded-memory pass."""
    flat = messages.flatten_struct(stored.parsed_messages(Tables(spark, folder), "sensors"), "sensors")
    return analytics.approx_hot_devices(flat.select("tenant", "dev_id"))


# --- batch and stream rows together ----------------------------------------------

def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every review, merged from files and topics."""
    return merged.current_reviews(merged.review_states(stored.review_versions(Tables(spark, folder))))


def sensor_climate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature, humidity and pressure around every tag."""
    return merged.sensor_climate_hourly(stored.sensor_readings(Tables(spark, folder)))


def device_outages(spark: SparkSession, folder: str, gap: int = 3600) -> DataFrame:
    """Times in which a tag was silent for more than ``gap`` seconds."""
    return merged.device_outages(stored.sensor_readings(Tables(spark, folder)), gap)


def battery_forecast(spark: SparkSession, folder: str, low: int = batteries.LOW) -> DataFrame:
    """When each tag's battery reaches ``low`` millivolts, so that it is changed in time."""
    return batteries.battery_forecast(stored.battery_readings(Tables(spark, folder)), low)


# --- quality -------------------------------------------------------------------

def quality_flags(spark: SparkSession, folder: str, minimum: float = 1.0) -> DataFrame:
    """Quality score, failed rules and admission of every batch-stored record."""
    t = Tables(spark, folder)
    return quality.quality_flags(stored.complete_reviews(t), stored.batch_sensors(t), minimum)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records checked and failing per tenant and quality rule."""
    t = Tables(spark, folder)
    flags = quality.quality_flags(stored.complete_reviews(t), stored.batch_sensors(t), 1.0)
    kinds = t.tenant_profiles.select("tenant", F.col("data_kind").alias("kind"))
    rules = kinds.select("tenant", F.explode(
        F.when(F.col("kind") == "reviews", F.array(*[F.lit(r) for r in ("comment", "date", "ids")]))
        .otherwise(F.array(*[F.lit(r) for r in ("device", "numbers", "time")]))).alias("rule"))
    return quality.quality_summary(flags, rules)


# --- outcomes ------------------------------------------------------------------

def _file_outcomes(t: Tables) -> DataFrame:
    verdicts = admission.file_verdicts(t.staged_files, t.tenant_profiles)
    return outcomes.file_outcomes({"reviews": t.review_rows, "sensors": t.sensor_rows}, verdicts)


def _message_outcomes(t: Tables) -> DataFrame:
    return outcomes.message_outcomes(t.topic_messages, t.tenant_profiles)


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record or message that reaches no tenant table, with the reason."""
    t = Tables(spark, folder)
    return outcomes.reject_quarantine(_file_outcomes(t), _message_outcomes(t))


def quarantine_replay(spark: SparkSession, folder: str, required: dict | None = None) -> DataFrame:
    """Incomplete records that hold every column their tenant still requires, reshaped for its collection."""
    t = Tables(spark, folder)
    return replay({"reviews": t.review_rows, "sensors": t.sensor_rows}, stored.accepted(t), t.tenant_profiles, required)


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, stored and rejected per reason, per tenant and mode."""
    t = Tables(spark, folder)
    return outcomes.ingest_reconciliation(_file_outcomes(t), _message_outcomes(t), t.tenant_profiles)


# --- streaming jobs (run to completion with an availableNow trigger) ------------

def _ingest_root(spark: SparkSession, folder: str) -> str:
    return run_stream_ingest(spark, folder, sinks=("store", "processing"))


def stream_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows stored by the stream ingest, read back from the tenants' stream tables."""
    root = _ingest_root(spark, folder)
    return stored_stream_rows(spark, root, Tables(spark, folder).tenant_profiles, "reviews")


def stream_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor rows stored by the stream ingest, read back from the tenants' stream tables."""
    root = _ingest_root(spark, folder)
    return stored_stream_rows(spark, root, Tables(spark, folder).tenant_profiles, "sensors")


def stream_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tenant, per-micro-batch stored rows and bytes written by the stream ingest."""
    root = _ingest_root(spark, folder)
    return read_table_or_empty(spark, os.path.join(root, "stream_metrics"),
                               "tenant string, rows bigint, bytes bigint, batch_id bigint") \
        .select("tenant", "batch_id", "rows", "bytes")


def sink_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered to the 'store' and 'processing' sinks by the stream ingest."""
    root = _ingest_root(spark, folder)
    prof = Tables(spark, folder).tenant_profiles
    cols = ["tenant", "topic", "partition", "offset"]
    store = stored_stream_rows(spark, root, prof, "reviews").select(*cols) \
        .unionByName(stored_stream_rows(spark, root, prof, "sensors").select(*cols))
    feed = read_table_or_empty(spark, os.path.join(root, "processing_feed"),
                               "tenant string, topic string, partition int, offset bigint, value binary, batch_id bigint")
    return store.select(F.lit("store").alias("sink"), *cols) \
        .unionByName(feed.select(F.lit("processing").alias("sink"), *cols))


def microbatch_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The topic log copied to a table micro-batch by micro-batch (stream job)."""
    return stream_jobs.microbatch_sink(spark, folder)


def topic_scan_stream(spark: SparkSession, folder: str, topic: str = "stream-topic-2") -> DataFrame:
    """One topic replicated from its earliest record by a stream job."""
    return stream_jobs.topic_scan_stream(spark, folder, topic)


def staging_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """File versions discovered from the listing stream, numbered in arrival order."""
    return stream_jobs.staging_discovery(spark, folder)


def periodic_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly traffic report computed by a streaming aggregation."""
    return stream_jobs.periodic_report_stream(spark, folder)


def stream_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of hours in which a tenant's stream had no message, as a stream job knows them once caught up."""
    root = run_folder(spark, "silences", folder)
    silences.watch_silences(topic_stream(spark, folder), Tables(spark, folder).tenant_profiles, root)
    return silences.read_silences(spark, root)


def topic_scan_batch(spark: SparkSession, folder: str, topic: str = "batch-topic-2",
                     start: dict | None = None, end: dict | None = None) -> DataFrame:
    """One topic read as a bounded table, within optional offset bounds."""
    return scan_topic(Tables(spark, folder).topic_messages, topic, start, end)


# --- writing pipelines ------------------------------------------------------------

def _batch_root(spark: SparkSession, folder: str) -> str:
    return run_folder(spark, "batch-ingest", folder)


def ingest_batch(spark: SparkSession, folder: str, root: str | None = None, shards: int = 8) -> str:
    """Run the batch file ingest over ``folder``; returns its output root."""
    t = Tables(spark, folder)
    root = root or _batch_root(spark, folder)
    ingest_staged_files(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root, shards)
    return root


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log lines the batch ingest appended, one per ingested file."""
    root = ingest_batch(spark, folder)
    return read_table_or_empty(spark, os.path.join(root, "run_log"), RUN_LOG_SCHEMA) \
        .select("file_id", "log_name", "stamp", "sleep", "chunk", "total", "exec_minutes", "status")


def platform_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log lines of one ingest of all files and topics, for every tenant."""
    t = Tables(spark, folder)
    root = run_folder(spark, "platform", folder)
    platform.ingest_platform(platform.Waiting.in_tables(t), t.tenant_profiles, root)
    return platform.run_lines(spark, root).select("tenant", "mode", "log_name", "source", "file_id", "read", "total", "bytes",
                                                  "stamp", "exec_minutes", "status")


def compact_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data files of every collection, before and after compaction.

    The collections are filled in two runs, files first, so that there is something to join.
    """
    t = Tables(spark, folder)
    root = run_folder(spark, "collections", folder)
    waiting = platform.Waiting.in_tables(t)
    platform.ingest_platform(platform.Waiting(waiting.staged, waiting.rows, waiting.messages.limit(0)), t.tenant_profiles, root)
    platform.ingest_platform(waiting, t.tenant_profiles, root)
    return compaction.compact_collections(spark, t.tenant_profiles, root)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that publishing complete sensor records to stream topics produces."""
    t = Tables(spark, folder)
    msgs = publish_messages(stored.complete_sensors(t), "sensors", t.tenant_profiles)
    return msgs.select("topic", "partition", "offset", "key", "payload")


def feed_stream_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that feeding accepted files of all tenants into their stream topics produces."""
    t = Tables(spark, folder)
    msgs = publish_all({"reviews": stored.complete_reviews(t), "sensors": stored.complete_sensors(t)},
                       t.tenant_profiles)
    return msgs.select("file_id", "line_no", "tenant", "topic", "payload")


def tenant_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's reshaping applied to its file records and its messages alike.

    One row per reshaped record: tenant, source ('file' or 'message') and the
    stored columns as a JSON object.
    """
    t = Tables(spark, folder)
    out = None
    for kind in ("reviews", "sensors"):
        cols = list(REVIEW_STORED if kind == "reviews" else SENSOR_STORED)
        files = reshape(stored.complete_reviews(t) if kind == "reviews" else stored.complete_sensors(t),
                        kind, keep=("tenant",))
        flat = messages.flatten_struct(stored.parsed_messages(t, kind), kind)
        msgs = reshape(flat, kind, keep=("tenant",))
        part = files.select("tenant", F.lit("file").alias("source"), F.to_json(F.struct(*cols)).alias("row")) \
            .unionByName(msgs.select("tenant", F.lit("message").alias("source"), F.to_json(F.struct(*cols)).alias("row")))
        out = part if out is None else out.unionByName(part)
    return out


# --- added reports ---------------------------------------------------------------

def missing_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which input columns make records of accepted files incomplete, per tenant."""
    t = Tables(spark, folder)
    acc = stored.accepted(t)
    return records.missing_field_profile(t.review_rows, acc, "reviews") \
        .unionByName(records.missing_field_profile(t.sensor_rows, acc, "sensors"))


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets seen, repeated and missing per topic partition of the topic log."""
    return messages.topic_offset_audit(Tables(spark, folder).topic_messages)
