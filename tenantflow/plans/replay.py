"""Replay of quarantined records once a tenant asks for fewer columns."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.functions.text import is_missing, null_token
from tenantflow.operators import records
from tenantflow.plans.batch import batch_log_names, write_log
from tenantflow.plans.store import new_run_id, runs_of, store_rows, unfinished_runs, write_run
from tenantflow.profiles import KIND_COLUMNS, KIND_STORED, load_profiles, tenant_transform
from tenantflow.streaming.sinks import read_table_or_empty

REPLAYED_SCHEMA = "tenant string, file_id bigint, line_no bigint, run_id string"
QUARANTINE_SCHEMA = "source string, tenant string, file_id bigint, line_no bigint, reason string, run_id string"


def required_columns(profiles_raw: DataFrame, required: dict[str, list[str]] | None = None) -> DataFrame:
    """Columns that must hold a value, per tenant: those of ``required``, else the fields of its message model."""
    columns = F.col("message_fields")
    for tenant, names in (required or {}).items():
        columns = F.when(F.col("tenant") == tenant, F.array(*[F.lit(n) for n in names]).cast("array<string>")).otherwise(columns)
    return load_profiles(profiles_raw).select("tenant", columns.alias("required"))


def with_required(rows: DataFrame, needed: DataFrame, kind: str) -> DataFrame:
    """Records (with their tenant) of ``kind`` in which every required column holds a value."""
    held = F.array_compact(F.array(*[F.when(~is_missing(F.col(c)), F.lit(c)) for c in (*KIND_COLUMNS[kind], "extra")]))
    return rows.join(needed, "tenant").filter(F.size(F.array_except("required", held)) == 0).drop("required")


def reshaped(rows: DataFrame, kind: str) -> DataFrame:
    """The stored columns of records that may miss fields; a missing field gives null."""
    known = rows.withColumns({c: null_token(F.col(c)) for c in KIND_COLUMNS[kind]})
    return tenant_transform(known, kind, keep=("tenant", "file_id", "line_no"))


def quarantine_replay(rows_of: dict[str, DataFrame], accepted: DataFrame, profiles_raw: DataFrame,
                      required: dict[str, list[str]] | None = None) -> DataFrame:
    """Incomplete records of accepted files that would be stored under the relaxed rule."""
    needed = required_columns(profiles_raw, required)
    reviews, sensors = (reshaped(with_required(records.incomplete_records(rows_of[kind], accepted, kind), needed, kind), kind)
                        for kind in ("reviews", "sensors"))
    return reviews.unionByName(sensors, allowMissingColumns=True) \
        .select("tenant", "file_id", "line_no", *KIND_STORED["reviews"], *KIND_STORED["sensors"])


def replay_quarantine(spark: SparkSession, rows_of: dict[str, DataFrame], profiles_raw: DataFrame, root: str,
                      required: dict[str, list[str]] | None = None) -> str:
    """Store the quarantined incomplete records of ``root`` that hold all required columns; returns the run id.

    ``<root>/replayed`` marks the records taken, before they are stored; the
    rest of the quarantine stays open. A run that stopped is finished first,
    with just its records, so none is stored twice. Rows stored before stay as
    they are, and the run log gets a line per file with replayed records.
    """
    taken, done = os.path.join(root, "replayed"), os.path.join(root, "replay_runs")
    position = ["file_id", "line_no"]
    kinds = profiles_raw.select("tenant", "data_kind")

    def run(run_id: str) -> None:
        started = time.time()
        marked = read_table_or_empty(spark, taken, REPLAYED_SCHEMA).filter(F.col("run_id") == run_id).drop("run_id")
        for kind, rows in rows_of.items():
            own = marked.join(kinds.filter(F.col("data_kind") == kind), "tenant").drop("data_kind")
            store_rows(reshaped(rows.join(own, position), kind), profiles_raw, root, run_id)
        totals = marked.groupBy("file_id").agg(F.count(F.lit(1)).alias("total"))
        write_log(root, run_id, marked.select("file_id", "tenant").distinct(), totals, batch_log_names(profiles_raw), started, "ok")
        write_run(spark.range(1).select(F.current_timestamp().alias("finished")), done, run_id)

    for stopped in unfinished_runs(spark, taken, done):
        run(stopped)
    still_open = read_table_or_empty(spark, os.path.join(root, "quarantine"), QUARANTINE_SCHEMA) \
        .filter("source = 'file' AND reason = 'incomplete'").select("tenant", *position).distinct() \
        .join(read_table_or_empty(spark, taken, REPLAYED_SCHEMA), position, "left_anti")
    needed = required_columns(profiles_raw, required)
    chosen = None
    for kind, rows in rows_of.items():
        own = still_open.join(kinds.filter(F.col("data_kind") == kind), "tenant").drop("data_kind")
        part = with_required(rows.join(own, position), needed, kind).select("tenant", *position)
        chosen = part if chosen is None else chosen.unionByName(part)
    run_id = new_run_id("replay")
    write_run(chosen.distinct(), taken, run_id)
    if run_id in runs_of(spark, taken):
        run(run_id)
    return run_id


# Equivalent SQL (DuckDB), used by the tests.
def _sql() -> str:
    from tenantflow.operators.admission import ADMIT_FILES_SQL
    from tenantflow.operators.records import complete_sql, present_sql
    parts = []
    for kind in ("reviews", "sensors"):
        table = "review_rows" if kind == "reviews" else "sensor_rows"
        value = {c: f"CASE WHEN {present_sql('r.' + c)} THEN r.{c} END" for c in KIND_COLUMNS[kind]}
        source = {**{c: c for c in KIND_COLUMNS[kind]}, "time": "readable_time",
                  "listing_id_id_reviewer_id": None}
        stored = []
        for c in (*KIND_STORED["reviews"], *KIND_STORED["sensors"]):
            if c not in KIND_STORED[kind]:
                stored.append(f"CAST(NULL AS VARCHAR) AS {c}")
            elif source[c] is None:
                stored.append(f"concat_ws('-', {value['listing_id']}, {value['id']}, {value['reviewer_id']}) AS {c}")
            else:
                stored.append(f"{value[source[c]]} AS {c}")
        held = ", ".join(f"CASE WHEN {present_sql('r.' + c)} THEN '{c}' END" for c in (*KIND_COLUMNS[kind], "extra"))
        parts.append(f"""
SELECT a.tenant, r.file_id, r.line_no, {', '.join(stored)}
FROM {table} r JOIN ({ADMIT_FILES_SQL}) a USING (file_id) JOIN tenant_profiles p ON p.tenant = a.tenant
ANTI JOIN ({complete_sql(kind, ADMIT_FILES_SQL)}) c ON c.file_id = r.file_id AND c.line_no = r.line_no
WHERE a.reason IS NULL AND p.data_kind = '{kind}' AND list_has_all([{held}], json_keys(p.data_model_json))
""")
    return " UNION ALL ".join(parts)


QUARANTINE_REPLAY_SQL = _sql()
