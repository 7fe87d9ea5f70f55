"""Plans of what the ingestion jobs store, shared by the pipelines and the reports.

Each function builds a lazy DataFrame from the input tables; nothing is
collected. The pipelines in :mod:`tenantflow.plans.batch` write these plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.functions.json import parse_message
from tenantflow.operators import admission, messages, records
from tenantflow.profiles import BATTERY_FIELDS, KIND_STORED, REVIEW_STORED, SENSOR_STORED, tenant_transform, topic_routes
from tenantflow.sources.tables import Tables


def accepted(t: Tables, staging_dir: str | None = None) -> DataFrame:
    """Accepted staged files (one DataFrame per Tables object and staging folder)."""
    key = f"accepted:{staging_dir}"
    if key not in t.memo:
        t.memo[key] = admission.accepted_files(t.staged_files, t.tenant_profiles, staging_dir)
    return t.memo[key]


def complete_reviews(t: Tables, staging_dir: str | None = None) -> DataFrame:
    return records.complete_records(t.review_rows, accepted(t, staging_dir), "reviews")


def complete_sensors(t: Tables, staging_dir: str | None = None) -> DataFrame:
    return records.complete_records(t.sensor_rows, accepted(t, staging_dir), "sensors")


def complete_all(t: Tables, staging_dir: str | None = None) -> DataFrame:
    """Complete records of both kinds: tenant, file_id, line_no, file time and path."""
    cols = ["tenant", "file_id", "line_no", "modification_time", "path"]
    return complete_reviews(t, staging_dir).select(*cols) \
        .unionByName(complete_sensors(t, staging_dir).select(*cols))


def batch_reviews(t: Tables, staging_dir: str | None = None) -> DataFrame:
    """Rows the batch file job stores for review tenants."""
    return records.store_reviews(complete_reviews(t, staging_dir))


def batch_sensors(t: Tables, staging_dir: str | None = None) -> DataFrame:
    """Rows the batch file job stores for sensor tenants."""
    return records.store_sensors(complete_sensors(t, staging_dir))


def parsed_messages(t: Tables, kind: str, mode: str | None = None) -> DataFrame:
    """Messages on tenant topics of ``kind`` (and ``mode``) with parsed fields."""
    return messages.parse_fields(messages.routed_messages(t.topic_messages, t.tenant_profiles, kind, mode), kind)


def batch_topic(t: Tables, kind: str) -> DataFrame:
    """Rows the batch topic job stores: well-formed messages of the batch topics."""
    flat = messages.flatten_struct(parsed_messages(t, kind, "batch"), kind)
    return messages.store_messages(flat, kind)


def quota_ranks(t: Tables) -> DataFrame:
    return messages.quota_ranks(t.topic_messages, t.tenant_profiles)


def stream_admitted(t: Tables, kind: str) -> DataFrame:
    """Stream-topic messages of ``kind`` that the quota admits, parsed."""
    if "stream_in_quota" not in t.memo:
        stream = messages.routed_messages(t.topic_messages, t.tenant_profiles, mode="stream")
        left = topic_routes(t.tenant_profiles).filter("mode = 'stream'").select("tenant", F.col("quota").alias("left"))
        t.memo["stream_in_quota"] = messages.within_quota(stream, left).filter(~F.col("over")).drop("over")
    return messages.parse_fields(t.memo["stream_in_quota"].filter(F.col("kind") == kind), kind)


def stream_stored(t: Tables, kind: str) -> DataFrame:
    """Rows the stream job stores: admitted, well-formed stream messages."""
    flat = messages.flatten_struct(stream_admitted(t, kind), kind)
    return messages.store_messages(flat, kind)


def _key_value(kind: str) -> F.Column:
    expr = None
    for c in KIND_STORED[kind]:
        cond = F.col("shard_key") == c
        expr = F.when(cond, F.col(c)) if expr is None else expr.when(cond, F.col(c))
    return F.coalesce(expr, F.lit(""))


def batch_stored_keyed(t: Tables) -> DataFrame:
    """Batch-stored rows of both kinds with the tenant's shard key value (null as '')."""
    prof = t.tenant_profiles.select("tenant", "shard_key")
    rev = batch_reviews(t).join(prof, "tenant")
    sen = batch_sensors(t).join(prof, "tenant")
    return rev.select("tenant", "file_id", "line_no", _key_value("reviews").alias("key_value")) \
        .unionByName(sen.select("tenant", "file_id", "line_no", _key_value("sensors").alias("key_value")))


def stream_flat_all(t: Tables) -> DataFrame:
    """Stored stream messages of both kinds with tenant, position and timestamp."""
    cols = ["tenant", "topic", "partition", "offset", "timestamp", "value"]
    rev = messages.flatten_struct(stream_admitted(t, "reviews"), "reviews").select(*cols)
    sen = messages.flatten_struct(stream_admitted(t, "sensors"), "sensors").select(*cols)
    return rev.unionByName(sen)


def review_versions(t: Tables) -> DataFrame:
    """Stored reviews of files and topics; ``at`` is the time of their file or message.

    ``source`` and ``place`` tell where a version comes from: the file and record
    number, or the topic partition and offset.
    """
    cols = ["tenant", *REVIEW_STORED, "at", "source", "place"]
    files = complete_reviews(t).withColumns({"at": F.col("modification_time"), "source": F.concat(F.lit("file:"), "file_id"), "place": F.col("line_no")})
    out = tenant_transform(files, "reviews", keep=("tenant", "at", "source", "place")).select(cols)
    for parsed in (parsed_messages(t, "reviews", "batch"), stream_admitted(t, "reviews")):
        flat = messages.flatten_struct(parsed, "reviews").withColumns(
            {"at": F.col("timestamp"), "source": F.concat(F.lit("topic:"), "topic", F.lit(":"), "partition"), "place": F.col("offset")})
        out = out.unionByName(tenant_transform(flat, "reviews", keep=("tenant", "at", "source", "place")).select(cols))
    return out


def sensor_readings(t: Tables) -> DataFrame:
    """Stored sensor rows of files, batch topics and stream topics."""
    cols = ["tenant", *SENSOR_STORED]
    return batch_sensors(t).select(cols).unionByName(batch_topic(t, "sensors").select(cols)) \
        .unionByName(stream_stored(t, "sensors").select(cols))


def battery_readings(t: Tables) -> DataFrame:
    """Time, battery and device of every sensor record of accepted files and every well-formed message.

    Incomplete records and messages over quota count too: a voltage holds whatever else is missing.
    """
    files = accepted(t).filter("kind = 'sensors'").select("file_id", "tenant")
    sent = messages.routed_messages(t.topic_messages, t.tenant_profiles, "sensors") \
        .select("tenant", parse_message(messages.decode_payload(F.col("value")), BATTERY_FIELDS).alias("data"))
    return t.sensor_rows.join(files, "file_id").select("tenant", *BATTERY_FIELDS) \
        .unionByName(sent.select("tenant", *[F.col("data")[f].alias(f) for f in BATTERY_FIELDS]))


# Equivalent SQL (DuckDB), used by the tests, for the stored-row plans and the reports built on them.
def _sql():
    from tenantflow.operators.admission import ADMIT_FILES_SQL
    from tenantflow.operators.records import complete_sql
    rev = complete_sql("reviews", ADMIT_FILES_SQL)
    sen = complete_sql("sensors", ADMIT_FILES_SQL)
    return rev, sen


COMPLETE_REVIEWS_SQL, COMPLETE_SENSORS_SQL = _sql()

BATCH_REVIEWS_SQL = f"""
SELECT tenant, file_id, line_no, concat_ws('-', listing_id, id, reviewer_id) AS listing_id_id_reviewer_id,
  date, reviewer_name, comments FROM ({COMPLETE_REVIEWS_SQL})
"""

BATCH_SENSORS_SQL = f"""
SELECT tenant, file_id, line_no, readable_time AS time, acceleration, acceleration_x, acceleration_y,
  humidity, pressure, temperature, dev_id FROM ({COMPLETE_SENSORS_SQL})
"""

COMPLETE_ALL_SQL = f"""
SELECT tenant, file_id, line_no, modification_time, path FROM ({COMPLETE_REVIEWS_SQL})
UNION ALL SELECT tenant, file_id, line_no, modification_time, path FROM ({COMPLETE_SENSORS_SQL})
"""

_ADMITTED = "SELECT file_id, tenant FROM ({a}) WHERE reason IS NULL"


def _rows_per_file_sql():
    from tenantflow.operators.admission import ADMIT_FILES_SQL
    return f"""
SELECT a.file_id, a.tenant, CAST(count(c.line_no) AS BIGINT) AS rows
FROM ({_ADMITTED.format(a=ADMIT_FILES_SQL)}) a LEFT JOIN ({COMPLETE_ALL_SQL}) c USING (file_id)
GROUP BY a.file_id, a.tenant
"""


ROWS_PER_FILE_SQL = _rows_per_file_sql()

RUNNING_PROGRESS_SQL = f"""
SELECT file_id, line_no, count(*) OVER (PARTITION BY file_id ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_so_far FROM ({COMPLETE_ALL_SQL})
"""

ROW_QUOTA_SQL = f"""
SELECT tenant, file_id, line_no, rank FROM (
  SELECT c.tenant, c.file_id, c.line_no,
    row_number() OVER (PARTITION BY c.tenant ORDER BY c.modification_time, c.path, c.file_id, c.line_no) AS rank,
    CAST(regexp_replace(p.max_messages, '[,\\s]', '', 'g') AS BIGINT) AS quota
  FROM ({COMPLETE_ALL_SQL}) c JOIN tenant_profiles p USING (tenant)) WHERE rank <= quota
"""

BATCH_KEYED_SQL = f"""
SELECT r.tenant, r.file_id, r.line_no, coalesce(CASE p.shard_key WHEN 'listing_id_id_reviewer_id' THEN r.listing_id_id_reviewer_id
  WHEN 'date' THEN r.date WHEN 'reviewer_name' THEN r.reviewer_name WHEN 'comments' THEN r.comments END, '') AS key_value
FROM ({BATCH_REVIEWS_SQL}) r JOIN tenant_profiles p USING (tenant)
UNION ALL
SELECT s.tenant, s.file_id, s.line_no, coalesce(CASE p.shard_key WHEN 'time' THEN s.time WHEN 'acceleration' THEN s.acceleration
  WHEN 'acceleration_x' THEN s.acceleration_x WHEN 'acceleration_y' THEN s.acceleration_y WHEN 'humidity' THEN s.humidity
  WHEN 'pressure' THEN s.pressure WHEN 'temperature' THEN s.temperature WHEN 'dev_id' THEN s.dev_id END, '') AS key_value
FROM ({BATCH_SENSORS_SQL}) s JOIN tenant_profiles p USING (tenant)
"""

KEY_SKEW_SQL = f"""
WITH k AS (SELECT tenant, key_value, count(*) AS c FROM ({BATCH_KEYED_SQL}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY c DESC, CAST(key_value AS BLOB)) AS rn FROM k)
SELECT tenant, CAST(sum(c) AS BIGINT) AS rows, count(*) AS keys, max(CASE WHEN rn = 1 THEN key_value END) AS top_key,
  CAST(max(CASE WHEN rn = 1 THEN c END) AS BIGINT) AS top_rows, max(CASE WHEN rn = 1 THEN c END) / sum(c) AS top_share
FROM r GROUP BY tenant
"""

HOT_KEYS_TOPK_SQL = f"""
WITH d AS (SELECT tenant, dev_id, count(*) AS readings FROM ({BATCH_SENSORS_SQL}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY readings DESC, CAST(dev_id AS BLOB) NULLS FIRST) AS rank,
      sum(readings) OVER (PARTITION BY tenant) AS total FROM d)
SELECT tenant, CAST(rank AS INTEGER) AS rank, dev_id, readings, readings / total AS share FROM r WHERE rank <= 10
"""

DEVICE_ACTIVITY_SQL = f"""
SELECT tenant, dev_id, count(*) AS readings,
  min(CASE WHEN regexp_matches(time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}Z$') THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ') END) AS first_seen,
  max(CASE WHEN regexp_matches(time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}Z$') THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ') END) AS last_seen,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}Z$')
     AND try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ') IS NOT NULL, false)) AS bad_times
FROM ({BATCH_SENSORS_SQL}) GROUP BY ALL
"""

LISTING_ACTIVITY_SQL = f"""
SELECT tenant, listing_id, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
  min(CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS first_date,
  max(CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS last_date
FROM ({COMPLETE_REVIEWS_SQL}) GROUP BY ALL
"""

DUPLICATE_ROWS_REPORT_SQL = f"""
SELECT tenant, CAST(sum(c) AS BIGINT) AS stored, count(*) AS "distinct", CAST(sum(c) - count(*) AS BIGINT) AS repeated,
  CAST(max(c) AS BIGINT) AS top_copies FROM (
  SELECT tenant, count(*) AS c FROM ({BATCH_REVIEWS_SQL}) GROUP BY tenant, listing_id_id_reviewer_id, date, reviewer_name, comments
  UNION ALL
  SELECT tenant, count(*) FROM ({BATCH_SENSORS_SQL})
  GROUP BY tenant, time, acceleration, acceleration_x, acceleration_y, humidity, pressure, temperature, dev_id)
GROUP BY tenant
"""

APPROX_DISTINCT_KEYS_EXACT_SQL = f"""
SELECT tenant, count(*) AS rows, count(DISTINCT key_value) AS distinct_est FROM ({BATCH_KEYED_SQL}) GROUP BY tenant
"""


def _missing_sql():
    from tenantflow.operators.admission import ADMIT_FILES_SQL
    from tenantflow.operators.records import missing_field_sql
    return missing_field_sql("reviews", ADMIT_FILES_SQL) + " UNION ALL " + missing_field_sql("sensors", ADMIT_FILES_SQL)


MISSING_FIELD_PROFILE_SQL = _missing_sql()
