"""Topic messages: routing, parsing, reshaping, the stream quota and traffic reports.

Messages use the Kafka record layout (topic, partition, offset, key, value,
timestamp, timestampType), whether read from Kafka or from a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.functions.json import decode_payload, parse_message, well_formed
from tenantflow.operators.ranking import sequence_number
from tenantflow.profiles import (REVIEW_MESSAGE_FIELDS, SENSOR_MESSAGE_FIELDS,
                                 tenant_transform, topic_routes)

MESSAGE_FIELDS = {"reviews": REVIEW_MESSAGE_FIELDS, "sensors": SENSOR_MESSAGE_FIELDS}
POSITION = ("topic", "partition", "offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset and the value as text."""
    return messages.select(*POSITION, decode_payload(F.col("value")).alias("text"))


def route_by_topic(messages: DataFrame, profiles_raw: DataFrame) -> DataFrame:
    """Messages with the tenant and mode of their topic; unknown topics get nulls.

    The route table has two rows per tenant, so Catalyst broadcasts it.
    """
    routes = topic_routes(profiles_raw)
    return messages.join(routes, "topic", "left")


def routed_messages(messages: DataFrame, profiles_raw: DataFrame, kind: str | None = None,
                    mode: str | None = None) -> DataFrame:
    """Messages on tenant topics (inner join), optionally of one kind and mode."""
    routes = topic_routes(profiles_raw)
    if kind:
        routes = routes.filter(F.col("kind") == kind)
    if mode:
        routes = routes.filter(F.col("mode") == mode)
    return messages.join(routes, "topic")


def parse_fields(messages: DataFrame, kind: str) -> DataFrame:
    """Add ``data`` (parsed struct) and ``malformed`` for messages of ``kind``."""
    parsed = parse_message(decode_payload(F.col("value")), MESSAGE_FIELDS[kind])
    return messages.withColumn("_p", parsed) \
        .withColumn("malformed", ~well_formed(F.col("_p"))) \
        .withColumn("data", F.when(~F.col("malformed"), F.col("_p")).otherwise(F.lit(None))) \
        .drop("_p")


def lost_reason(over: Column) -> Column:
    """Why a message with its ``tenant`` and ``kind`` isn't stored; null if it is."""
    reason = F.when(F.col("tenant").isNull(), "unrouted")
    for kind, fields in MESSAGE_FIELDS.items():
        malformed = ~well_formed(parse_message(decode_payload(F.col("value")), fields))
        reason = reason.when(F.col("kind") == kind, F.when(malformed, "malformed").when(over, "over_quota"))
    return reason


def flatten_struct(parsed: DataFrame, kind: str) -> DataFrame:
    """Lift the parsed fields of well-formed messages to top-level columns.

    A malformed message gives an empty list instead of being filtered: Spark would
    move a filter to the scan, and parse the messages of all topics there once more.
    """
    one = F.struct(*[F.col("data")[f].alias(f) for f in MESSAGE_FIELDS[kind]])
    return parsed.select(*[c for c in parsed.columns if c not in ("data", "malformed")],
                         F.inline(F.when(~F.col("malformed"), F.array(one))))


def json_parse(parsed: DataFrame) -> DataFrame:
    """Sensor messages with their nine-field struct (all null when malformed)."""
    fields = SENSOR_MESSAGE_FIELDS
    data = F.struct(*[F.col("data")[f].alias(f) for f in fields])
    return parsed.select(*POSITION, data.alias("data"), "malformed")


def store_messages(flat: DataFrame, kind: str) -> DataFrame:
    """Reshape flattened messages of ``kind`` into stored rows keyed by position."""
    return tenant_transform(flat, kind, keep=("tenant", *POSITION))


def quota_ranks(messages: DataFrame, profiles_raw: DataFrame) -> DataFrame:
    """Stream-topic messages ranked per tenant in arrival order, with the quota verdict.

    Arrival order is timestamp, partition, offset; every message counts,
    malformed ones included. ``admitted`` is rank <= quota.
    """
    stream = routed_messages(messages, profiles_raw, mode="stream") \
        .select("tenant", "kind", "quota", *POSITION, "timestamp")  # payloads stay out of the shuffle
    ranked = sequence_number(stream, ["tenant"], ["timestamp", "partition", "offset"])
    return ranked.withColumn("admitted", F.col("rank") <= F.col("quota"))


ARRIVAL = ("timestamp", "partition", "offset")


def within_quota(messages: DataFrame, left: DataFrame, counted: Column | None = None) -> DataFrame:
    """Messages with ``over``, true for those that arrive after their tenant's quota is used up.

    ``left`` says how many more messages each ``tenant`` may send, and has all
    tenants. All messages count unless ``counted`` says which; the others are
    never over. Only positions are ranked. They give the first message over each
    quota, one row per tenant, and every message is compared with it. These few
    rows go to the messages, so no task gets all messages of a tenant.
    """
    arrival, counted = F.struct(*ARRIVAL), F.lit(True) if counted is None else counted
    ranked = sequence_number(messages.filter(counted).select("tenant", *ARRIVAL), ["tenant"], list(ARRIVAL), few_groups=True)
    first = ranked.join(left, "tenant").filter(F.col("rank") == F.greatest(F.col("left"), F.lit(0)) + 1) \
        .select("tenant", arrival.alias("_first"))
    return messages.join(F.broadcast(first), "tenant", "left") \
        .withColumn("over", F.coalesce(counted & (arrival >= F.col("_first")), F.lit(False))).drop("_first")


def quota_usage(ranked: DataFrame, profiles_raw: DataFrame) -> DataFrame:
    """Quota, received, used, remaining, over and the first over-quota time per tenant."""
    quota = profiles_raw.select("tenant", F.regexp_replace("max_messages", r"[,\s]", "")
                                .cast("bigint").alias("quota"))
    recv = ranked.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("received"),
        F.min(F.when(F.col("rank") == F.col("quota") + 1, F.col("timestamp"))).alias("first_over"))
    out = quota.join(recv, "tenant", "left") \
        .withColumn("received", F.coalesce(F.col("received"), F.lit(0)).cast("bigint"))
    used = F.least(F.col("received"), F.col("quota"))
    return out.select("tenant", "quota", "received", used.alias("used"),
                      (F.col("quota") - used).alias("remaining"),
                      (F.col("received") - used).alias("over"), "first_over")


def message_size_stats(messages: DataFrame) -> DataFrame:
    """Count, nulls, empties, total, min, max and mean payload bytes per topic."""
    size = F.octet_length("value")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(size == 0).alias("empty_values"),
        F.sum(size).cast("bigint").alias("bytes"),
        F.min(size).cast("bigint").alias("min_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("avg_bytes"))


def resend_report(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once per topic (byte-for-byte equal values).

    Aggregates on a 128-bit digest pair of the value instead of the value itself,
    so the shuffle carries fixed-size keys whatever the payload size.
    """
    m = messages.filter(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    digest = [F.xxhash64("value").alias("_h1"), F.md5("value").alias("_h2"),
              F.octet_length("value").alias("_len")]
    copies = m.groupBy("topic", *digest).agg(F.count(F.lit(1)).alias("_c"))
    return copies.groupBy("topic").agg(
        F.sum("_c").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("resent"),
        F.max("_c").cast("bigint").alias("max_copies"))


def with_prior_max(messages: DataFrame, block: int = 65_536) -> DataFrame:
    """Message positions and times with ``prior_max``, the largest time at smaller offsets of the partition.

    The running maximum is a blocked prefix scan: offsets are cut into blocks
    of ``block``; a window per (topic, partition, block) gives the maximum
    inside the block, and a window over the per-block maxima (one row per
    block) gives the maximum of all earlier blocks. No window group is larger
    than one block, however hot a partition is.
    """
    m = messages.select(*POSITION, "timestamp").withColumn("_blk", F.floor(F.col("offset") / block))
    inside = Window.partitionBy("topic", "partition", "_blk").orderBy("offset") \
        .rangeBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_in", F.max("timestamp").over(inside))
    blocks = m.groupBy("topic", "partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev", F.max("_bmax").over(earlier)).drop("_bmax")
    return m.join(blocks, ["topic", "partition", "_blk"]) \
        .select(*POSITION, "timestamp", F.greatest("_in", "_prev").alias("prior_max"))


def late_messages(messages: DataFrame, threshold_s: int = 600, block: int = 65_536) -> DataFrame:
    """Messages whose timestamp trails the largest earlier timestamp of their partition."""
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return with_prior_max(messages, block).withColumn("lateness_us", lateness) \
        .filter(F.col("lateness_us") > threshold_s * 1_000_000)


def stream_late_drops(messages: DataFrame, profiles_raw: DataFrame, delay: int = 600) -> DataFrame:
    """Messages that an hourly report with a watermark of ``delay`` seconds would drop, per tenant and hour.

    ``needed_us`` is the shortest delay beyond which the hour loses nothing.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    behind = F.unix_micros("prior_max") - F.unix_micros(hour) - 3_600_000_000
    return route_by_topic(with_prior_max(messages), profiles_raw).filter(F.col("tenant").isNotNull()) \
        .withColumn("_behind", behind) \
        .groupBy("tenant", "mode", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_behind") >= delay * 1_000_000).alias("dropped"),
            F.greatest(F.max("_behind"), F.lit(0)).cast("bigint").alias("needed_us"))


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Top-level JSON keys per topic with counts of string, number, null and other values.

    Payloads are parsed as VARIANT (a repeated key keeps its last value when
    ``spark.sql.variant.allowDuplicateKeys`` is on); only JSON objects count.
    """
    spark = messages.sparkSession
    v = messages.filter(well_formed(parse_message(decode_payload(F.col("value")), ()))) \
        .select("topic", F.expr("try_parse_json(CAST(value AS STRING))").alias("_v")) \
        .filter(F.expr("schema_of_variant(_v)").startswith("OBJECT")).alias("m")
    fields = v.lateralJoin(spark.tvf.variant_explode(F.col("m._v").outer())) \
        .select("topic", F.col("key").alias("field"), F.col("value").alias("val"))
    kind = F.expr("schema_of_variant(val)")
    is_num = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") \
        | kind.startswith("INT") | kind.startswith("FLOAT") | kind.startswith("SMALLINT") \
        | kind.startswith("TINYINT")
    return fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(kind == "STRING").alias("strings"),
        F.count_if(is_num).alias("numbers"),
        F.count_if(kind == "VOID").alias("nulls"),
        F.count_if((kind != "STRING") & ~is_num & (kind != "VOID")).alias("others"))


def period_seconds(period: str) -> float:
    """Length in seconds of a period written like '1 hour', '15 minutes' or '1 day'."""
    count, unit = period.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit.rstrip("s")]
    return float(count) * scale


def periodic_report(messages: DataFrame, profiles_raw: DataFrame, period: str = "1 hour") -> DataFrame:
    """Messages, bytes, mean bytes and rate (per second) per tenant, mode and period (UTC-aligned)."""
    routed = routed_messages(messages, profiles_raw)
    start = F.window("timestamp", period).start.alias("window_start")
    agg = routed.groupBy("tenant", "mode", start).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"))
    return agg.withColumn("avg_bytes", F.col("bytes") / F.col("messages")) \
        .withColumn("rate", F.col("messages") / F.lit(period_seconds(period)))


def threshold_alerts(messages: DataFrame, profiles_raw: DataFrame, min_messages: int = 1,
                     thresholds: DataFrame | None = None) -> DataFrame:
    """Hours between a tenant's first and last stream message with too few messages.

    Silent hours are generated per tenant with ``sequence`` over its span
    (one row per hour, bounded by the time span, not by traffic). A
    ``thresholds`` table (tenant, min_messages) sets per-tenant limits;
    tenants missing from it use ``min_messages``.
    """
    stream = routed_messages(messages, profiles_raw, mode="stream") \
        .withColumn("_h", F.date_trunc("hour", F.col("timestamp")))
    counts = stream.groupBy("tenant", "_h").agg(F.count(F.lit(1)).alias("messages"))
    span = counts.groupBy("tenant").agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    hours = span.select("tenant", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("_h"))
    out = hours.join(counts, ["tenant", "_h"], "left") \
        .select("tenant", F.col("_h").alias("window_start"),
                F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"))
    if thresholds is None:
        return out.filter(F.col("messages") < min_messages)
    limits = thresholds.select("tenant", F.col("min_messages").alias("_min"))
    return out.join(limits, "tenant", "left") \
        .filter(F.col("messages") < F.coalesce(F.col("_min"), F.lit(min_messages))).drop("_min")


# Equivalent SQL (DuckDB), used by the tests, for the message reports.
ROUTES_SQL = """
SELECT batch_topic AS topic, tenant, 'batch' AS mode, data_kind AS kind FROM tenant_profiles
UNION ALL SELECT stream_topic, tenant, 'stream', data_kind FROM tenant_profiles
"""

ROUTE_BY_TOPIC_SQL = f"""
SELECT m.topic, m."partition", m."offset", r.tenant, r.mode
FROM topic_messages m LEFT JOIN ({ROUTES_SQL}) r USING (topic)
"""

DECODE_PAYLOAD_SQL = """SELECT topic, "partition", "offset", decode(value) AS text FROM topic_messages"""

MESSAGE_SIZE_STATS_SQL = """
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
  CAST(sum(octet_length(value)) AS BIGINT) AS bytes, CAST(min(octet_length(value)) AS BIGINT) AS min_bytes,
  CAST(max(octet_length(value)) AS BIGINT) AS max_bytes, avg(octet_length(value)) AS avg_bytes
FROM topic_messages GROUP BY topic
"""

RESEND_REPORT_SQL = """
SELECT topic, CAST(sum(c) AS BIGINT) AS messages, count(*) AS "distinct", CAST(sum(c) - count(*) AS BIGINT) AS resent,
  CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT topic, value, count(*) AS c FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
      GROUP BY topic, value) GROUP BY topic
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", prior_max,
  epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM topic_messages)
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 600000000
"""

STREAM_LATE_DROPS_SQL = f"""
SELECT r.tenant, r.mode, date_trunc('hour', m."timestamp") AS window_start, count(*) AS messages,
  count(*) FILTER (WHERE m.prior_max - INTERVAL 600 SECOND >= date_trunc('hour', m."timestamp") + INTERVAL 1 HOUR) AS dropped,
  greatest(coalesce(max(epoch_us(m.prior_max) - epoch_us(date_trunc('hour', m."timestamp")) - 3600000000), 0), 0) AS needed_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM topic_messages) m
JOIN ({ROUTES_SQL}) r USING (topic) GROUP BY 1, 2, 3
"""

QUOTA_RANKS_SQL = f"""
SELECT r.tenant, m.topic, m."partition", m."offset", m."timestamp",
  row_number() OVER (PARTITION BY r.tenant ORDER BY m."timestamp", m."partition", m."offset") AS rank,
  CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT) AS quota
FROM topic_messages m JOIN ({ROUTES_SQL}) r USING (topic) JOIN tenant_profiles p ON p.tenant = r.tenant
WHERE r.mode = 'stream'
"""

STREAM_QUOTA_SQL = f"""SELECT tenant, topic, "partition", "offset", rank, rank <= quota AS admitted FROM ({QUOTA_RANKS_SQL})"""

QUOTA_USAGE_SQL = f"""
SELECT p.tenant, CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT) AS quota,
  coalesce(q.received, 0) AS received,
  least(coalesce(q.received, 0), CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT)) AS used,
  CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT) - least(coalesce(q.received, 0), CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT)) AS remaining,
  coalesce(q.received, 0) - least(coalesce(q.received, 0), CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT)) AS over,
  q.first_over
FROM tenant_profiles p LEFT JOIN (
  SELECT tenant, count(*) AS received, min(CASE WHEN rank = quota + 1 THEN "timestamp" END) AS first_over
  FROM ({QUOTA_RANKS_SQL}) GROUP BY tenant) q USING (tenant)
"""

PERIODIC_REPORT_SQL = f"""
SELECT r.tenant, r.mode, date_trunc('hour', m."timestamp") AS window_start, count(*) AS messages,
  CAST(coalesce(sum(octet_length(m.value)), 0) AS BIGINT) AS bytes,
  CAST(coalesce(sum(octet_length(m.value)), 0) / count(*) AS DOUBLE) AS avg_bytes, CAST(count(*) / 3600.0 AS DOUBLE) AS rate
FROM topic_messages m JOIN ({ROUTES_SQL}) r USING (topic) GROUP BY 1, 2, 3
"""

THRESHOLD_ALERTS_SQL = f"""
WITH c AS (SELECT r.tenant, date_trunc('hour', m."timestamp") AS h, count(*) AS n
           FROM topic_messages m JOIN ({ROUTES_SQL}) r USING (topic) WHERE r.mode = 'stream' GROUP BY 1, 2),
s AS (SELECT tenant, min(h) AS lo, max(h) AS hi FROM c GROUP BY tenant),
g AS (SELECT tenant, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM s)
SELECT g.tenant, g.h AS window_start, CAST(coalesce(c.n, 0) AS BIGINT) AS messages
FROM g LEFT JOIN c USING (tenant, h) WHERE coalesce(c.n, 0) < 1
"""

_WELL_FORMED = "(m.value IS NOT NULL AND json_valid(decode(m.value)) AND json_type(decode(m.value)) = 'OBJECT')"


def _fields_sql(fields) -> str:
    return ", ".join(f"json_extract_string(decode(m.value), '$.{f}') AS {f}" for f in fields)


def parsed_sql(kind: str, mode: str | None = None, fields: tuple[str, ...] | None = None) -> str:
    """DuckDB SQL of well-formed messages of ``kind`` (and ``mode``) with their fields."""
    mode_filter = f" AND r.mode = '{mode}'" if mode else ""
    return (f"SELECT r.tenant, r.mode, m.topic, m.\"partition\", m.\"offset\", m.\"timestamp\", m.value, "
            f"{_fields_sql(fields or MESSAGE_FIELDS[kind])} FROM topic_messages m JOIN ({ROUTES_SQL}) r USING (topic) "
            f"WHERE r.kind = '{kind}'{mode_filter} AND {_WELL_FORMED}")


FLATTEN_STRUCT_SQL = ("SELECT topic, \"partition\", \"offset\", listing_id, id, date, reviewer_id, reviewer_name, "
                      f"comments FROM ({parsed_sql('reviews')})")

_NULL_SENSOR = ", ".join(f"{f} := CAST(NULL AS VARCHAR)" for f in SENSOR_MESSAGE_FIELDS)
JSON_PARSE_SQL = f"""
SELECT topic, "partition", "offset", struct_pack({', '.join(f"{f} := {f}" for f in SENSOR_MESSAGE_FIELDS)}) AS data,
  false AS malformed FROM ({parsed_sql('sensors')})
UNION ALL
SELECT m.topic, m."partition", m."offset", struct_pack({_NULL_SENSOR}) AS data, true AS malformed
FROM topic_messages m JOIN ({ROUTES_SQL}) r USING (topic) WHERE r.kind = 'sensors'
  AND NOT coalesce(m.value IS NOT NULL AND json_valid(decode(m.value))
                   AND json_type(CASE WHEN json_valid(decode(m.value)) THEN decode(m.value) ELSE '0' END) = 'OBJECT', false)
"""

_REVIEW_OUT = "tenant, topic, \"partition\", \"offset\", concat_ws('-', listing_id, id, reviewer_id) AS listing_id_id_reviewer_id, date, reviewer_name, comments"
_SENSOR_OUT = ("tenant, topic, \"partition\", \"offset\", readable_time AS time, acceleration, acceleration_x, "
               "acceleration_y, humidity, pressure, temperature, dev_id")

BATCH_TOPIC_REVIEWS_SQL = f"SELECT {_REVIEW_OUT} FROM ({parsed_sql('reviews', 'batch')})"
BATCH_TOPIC_SENSORS_SQL = f"SELECT {_SENSOR_OUT} FROM ({parsed_sql('sensors', 'batch')})"

_ADMITTED_KEYS = f"SELECT topic, \"partition\", \"offset\" FROM ({QUOTA_RANKS_SQL}) WHERE rank <= quota"
STREAM_REVIEWS_SQL = (f"SELECT {_REVIEW_OUT} FROM ({parsed_sql('reviews', 'stream')}) "
                      f"SEMI JOIN ({_ADMITTED_KEYS}) USING (topic, \"partition\", \"offset\")")
STREAM_SENSORS_SQL = (f"SELECT {_SENSOR_OUT} FROM ({parsed_sql('sensors', 'stream')}) "
                      f"SEMI JOIN ({_ADMITTED_KEYS}) USING (topic, \"partition\", \"offset\")")

TOPIC_SCAN_BATCH_SQL = """SELECT * FROM topic_messages WHERE topic = 'batch-topic-2'"""
TOPIC_SCAN_STREAM_SQL = """SELECT * FROM topic_messages WHERE topic = 'stream-topic-2'"""
MICROBATCH_SINK_SQL = """SELECT topic, "partition", "offset", value FROM topic_messages"""
STAGING_DISCOVERY_SQL = """
SELECT file_id, path, modification_time, length, row_number() OVER (ORDER BY modification_time, path, file_id) AS seq
FROM staged_files WHERE NOT regexp_matches(path, '/processed/[^/]*$')
"""
SINK_FANOUT_SQL = f"""
SELECT s.sink, tenant, topic, "partition", "offset" FROM (
  SELECT tenant, topic, "partition", "offset" FROM ({STREAM_REVIEWS_SQL})
  UNION ALL SELECT tenant, topic, "partition", "offset" FROM ({STREAM_SENSORS_SQL})) x,
  (SELECT unnest(['store', 'processing']) AS sink) s
"""


def topic_offset_audit(messages_df: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct offsets, repeats, the offset range and gaps.

    gaps counts offsets between the smallest and largest seen that never
    appear; a complete log has none. Aggregates combine map-side.
    """
    per = messages_df.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_c"))
    agg = per.groupBy("topic", "partition").agg(
        F.sum("_c").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return agg.select("topic", "partition", "messages", "offsets",
                      (F.col("messages") - F.col("offsets")).alias("repeats"), "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("gaps"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", CAST(sum(c) AS BIGINT) AS messages, count(*) AS offsets,
  CAST(sum(c) - count(*) AS BIGINT) AS repeats, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS gaps
FROM (SELECT topic, "partition", "offset", count(*) AS c FROM topic_messages GROUP BY ALL) GROUP BY topic, "partition"
"""
