"""Outcome accounting: every record and message is stored or quarantined with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.functions.json import decode_payload, parse_message, well_formed
from tenantflow.operators import messages, records
from tenantflow.operators.ranking import sequence_number
from tenantflow.profiles import KIND_COLUMNS

FILE_REASONS = ("file_rejected", "incomplete")
MESSAGE_REASONS = ("unrouted", "malformed", "over_quota")


def file_outcomes(rows_by_kind: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Outcome of each record of a visible routed file: stored, file_rejected or incomplete.

    ``rows_by_kind`` maps a record kind to its records, ``verdicts`` holds the
    admission verdicts (with the extra column name of each file). Completeness
    is evaluated on the record itself, so records are joined only with the
    file list (broadcast behind a size check), never with each other.
    """
    files = verdicts.filter(F.col("tenant").isNotNull()).select("file_id", "tenant", "accepted", "extra_name")
    out = None
    for kind, rows in rows_by_kind.items():
        rec = rows.join(files, "file_id")
        complete = records.all_present(KIND_COLUMNS[kind], F.col("extra_name").isNotNull())
        outcome = F.when(~F.col("accepted"), F.lit("file_rejected")) \
            .when(complete, F.lit("stored")).otherwise(F.lit("incomplete"))
        part = rec.select("tenant", "file_id", "line_no", outcome.alias("outcome"))
        out = part if out is None else out.unionByName(part)
    return out


def message_outcomes(messages_df: DataFrame, profiles_raw: DataFrame) -> DataFrame:
    """Outcome of each message: stored, unrouted, malformed or over_quota, in one pass.

    Well-formedness is parsed with the schema of the topic's record kind; the
    quota rank of stream messages comes from ranking them with the malformed
    flag carried along, so no join on message position is needed.
    """
    routed = messages.route_by_topic(messages_df, profiles_raw)
    malformed = F.lit(False)
    for kind, fields in messages.MESSAGE_FIELDS.items():
        parsed = parse_message(decode_payload(F.col("value")), fields)
        malformed = F.when(F.col("kind") == kind, ~well_formed(parsed)).otherwise(malformed)
    flagged = routed.select("tenant", "mode", "topic", "partition", "offset", "timestamp", "quota",
                            malformed.alias("malformed"))
    stream = sequence_number(flagged.filter(F.col("mode") == "stream"), ["tenant"],
                             ["timestamp", "partition", "offset"], "rank") \
        .withColumn("admitted", F.col("rank") <= F.col("quota"))
    other = flagged.filter(F.col("mode").isNull() | (F.col("mode") != "stream")) \
        .withColumn("rank", F.lit(None).cast("bigint")).withColumn("admitted", F.lit(True))
    m = stream.unionByName(other)
    outcome = F.when(F.col("tenant").isNull(), F.lit("unrouted")) \
        .when(F.col("malformed"), F.lit("malformed")) \
        .when(~F.col("admitted"), F.lit("over_quota")) \
        .otherwise(F.lit("stored"))
    return m.select("tenant", "mode", "topic", "partition", "offset", outcome.alias("outcome"))


def reject_quarantine(files: DataFrame, msgs: DataFrame) -> DataFrame:
    """Records and messages that reach no tenant table, with their reason."""
    f = files.filter(F.col("outcome") != "stored").select(
        F.lit("file").alias("source"), "tenant", "file_id", "line_no",
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.col("outcome").alias("reason"))
    m = msgs.filter(F.col("outcome") != "stored").select(
        F.lit("message").alias("source"), "tenant", F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"), "topic", "partition", "offset",
        F.col("outcome").alias("reason"))
    return f.unionByName(m)


def ingest_reconciliation(files: DataFrame, msgs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Read, stored and each reject reason per tenant and mode, zeros included."""
    def counts(df: DataFrame) -> DataFrame:
        return df.groupBy("tenant", "mode").agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("outcome") == "stored").alias("stored"),
            F.count_if(F.col("outcome") == "file_rejected").alias("file_rejected"),
            F.count_if(F.col("outcome") == "incomplete").alias("incomplete"),
            F.count_if(F.col("outcome") == "malformed").alias("malformed"),
            F.count_if(F.col("outcome") == "over_quota").alias("over_quota"))
    both = counts(files.withColumn("mode", F.lit("batch"))) \
        .unionByName(counts(msgs.filter(F.col("mode") == "stream")))
    grid = tenants.select("tenant", F.explode(F.array(F.lit("batch"), F.lit("stream"))).alias("mode"))
    cols = ["read", "stored", "file_rejected", "incomplete", "malformed", "over_quota"]
    out = grid.join(both, ["tenant", "mode"], "left")
    return out.select("tenant", "mode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _outcome_sql():
    from tenantflow.operators.admission import ADMIT_FILES_SQL
    from tenantflow.operators.messages import QUOTA_RANKS_SQL, ROUTES_SQL
    from tenantflow.plans.stored import COMPLETE_ALL_SQL
    files = f"""
SELECT a.tenant, r.file_id, r.line_no,
  CASE WHEN a.reason IS NOT NULL THEN 'file_rejected' WHEN c.file_id IS NOT NULL THEN 'stored' ELSE 'incomplete' END AS outcome
FROM (SELECT file_id, line_no FROM review_rows UNION ALL SELECT file_id, line_no FROM sensor_rows) r
JOIN ({ADMIT_FILES_SQL}) a USING (file_id)
LEFT JOIN ({COMPLETE_ALL_SQL}) c ON c.file_id = r.file_id AND c.line_no = r.line_no
WHERE a.tenant IS NOT NULL
"""
    wf = ("coalesce(m.value IS NOT NULL AND json_valid(decode(m.value)) AND "
          "json_type(CASE WHEN json_valid(decode(m.value)) THEN decode(m.value) ELSE '0' END) = 'OBJECT', false)")
    msgs = f"""
SELECT r.tenant, r.mode, m.topic, m."partition", m."offset",
  CASE WHEN r.tenant IS NULL THEN 'unrouted' WHEN NOT {wf} THEN 'malformed'
       WHEN r.mode = 'stream' AND q.rank > q.quota THEN 'over_quota' ELSE 'stored' END AS outcome
FROM topic_messages m LEFT JOIN ({ROUTES_SQL}) r USING (topic)
LEFT JOIN ({QUOTA_RANKS_SQL}) q ON q.topic = m.topic AND q."partition" = m."partition" AND q."offset" = m."offset"
"""
    quarantine = f"""
SELECT 'file' AS source, tenant, file_id, line_no, CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS INTEGER) AS "partition",
  CAST(NULL AS BIGINT) AS "offset", outcome AS reason FROM ({files}) WHERE outcome <> 'stored'
UNION ALL
SELECT 'message', tenant, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), topic, "partition", "offset", outcome
FROM ({msgs}) WHERE outcome <> 'stored'
"""
    counts = """count(*) AS read, count(*) FILTER (WHERE outcome = 'stored') AS stored,
  count(*) FILTER (WHERE outcome = 'file_rejected') AS file_rejected, count(*) FILTER (WHERE outcome = 'incomplete') AS incomplete,
  count(*) FILTER (WHERE outcome = 'malformed') AS malformed, count(*) FILTER (WHERE outcome = 'over_quota') AS over_quota"""
    recon = f"""
WITH b AS (SELECT tenant, 'batch' AS mode, {counts} FROM ({files}) GROUP BY tenant),
s AS (SELECT tenant, 'stream' AS mode, {counts} FROM ({msgs}) WHERE mode = 'stream' GROUP BY tenant),
g AS (SELECT tenant, unnest(['batch', 'stream']) AS mode FROM tenant_profiles),
u AS (SELECT * FROM b UNION ALL SELECT * FROM s)
SELECT g.tenant, g.mode, coalesce(u.read, 0) AS read, coalesce(u.stored, 0) AS stored,
  coalesce(u.file_rejected, 0) AS file_rejected, coalesce(u.incomplete, 0) AS incomplete,
  coalesce(u.malformed, 0) AS malformed, coalesce(u.over_quota, 0) AS over_quota
FROM g LEFT JOIN u USING (tenant, mode)
"""
    return quarantine, recon


REJECT_QUARANTINE_SQL, INGEST_RECONCILIATION_SQL = _outcome_sql()
