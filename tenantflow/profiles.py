"""Tenant profiles: the typed form of each tenant's written contract.

A profile drives admission (prefix, header, size cap), parsing (record kind,
message fields), routing (topics), storage (databases, collection, shard key)
and the stream quota. Adding a tenant means adding a row to the contract table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.functions.text import composite_key, quota_number, strip_white_space

# Columns of the two record kinds, as written in file headers.
REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")
SENSOR_COLUMNS = ("time", "readable_time", "acceleration", "acceleration_x", "acceleration_y",
                  "acceleration_z", "battery", "humidity", "pressure", "temperature", "dev_id")
# Sensor files spell the device column with a hyphen.
SENSOR_HEADER_ALIASES = {"dev-id": "dev_id"}

# Fields read from JSON messages of each kind (all as strings).
REVIEW_MESSAGE_FIELDS = REVIEW_COLUMNS
SENSOR_MESSAGE_FIELDS = ("time", "readable_time", "acceleration", "acceleration_x",
                         "acceleration_y", "humidity", "pressure", "temperature", "dev_id")

# Fields that tell a tag's voltage; they aren't stored.
BATTERY_FIELDS = ("time", "battery", "dev_id")

# Stored columns of each kind, in order.
REVIEW_STORED = ("listing_id_id_reviewer_id", "date", "reviewer_name", "comments")
SENSOR_STORED = ("time", "acceleration", "acceleration_x", "acceleration_y", "humidity",
                 "pressure", "temperature", "dev_id")

KIND_COLUMNS = {"reviews": REVIEW_COLUMNS, "sensors": SENSOR_COLUMNS}
KIND_STORED = {"reviews": REVIEW_STORED, "sensors": SENSOR_STORED}


def reviews_transform(df: DataFrame) -> DataFrame:
    """Reshape parsed review fields: composite key, then date, name and comments."""
    return df.withColumn(
        "listing_id_id_reviewer_id",
        composite_key(F.col("listing_id"), F.col("id"), F.col("reviewer_id")),
    ).drop("listing_id", "id", "reviewer_id")


def sensors_transform(df: DataFrame) -> DataFrame:
    """Reshape parsed sensor fields: drop epoch time, readable_time becomes time."""
    out = df.drop("time").withColumnsRenamed({"readable_time": "time"})
    for name in ("acceleration_z", "battery"):
        if name in out.columns:
            out = out.drop(name)
    return out


TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "reviews": reviews_transform,
    "sensors": sensors_transform,
}


#: A tenant's own function: from the record kind and the stored columns to the columns that it changes.
TenantFunction = Callable[[str, dict[str, Column]], dict[str, Column]]


def tenant_transform(df: DataFrame, kind: str, keep: tuple[str, ...] = (),
                     own: dict[str, TenantFunction] | None = None) -> DataFrame:
    """Apply the reshaping of record kind ``kind`` and order the stored columns.

    The same function serves files and messages, batch and stream; ``keep``
    lists leading identity columns (tenant, file or message position). ``own``
    maps tenants to functions of their own, which change stored columns after
    that. All tenants are reshaped in one pass, so ``df`` needs its ``tenant``.
    """
    out = df.transform(TRANSFORMS[kind])
    columns = {c: F.col(c) for c in KIND_STORED[kind]}
    for tenant, function in (own or {}).items():
        changed = function(kind, {c: F.col(c) for c in columns})
        if unknown := set(changed) - set(columns):
            raise ValueError(f"{tenant} stores no column {sorted(unknown)}")
        columns |= {c: F.when(F.col("tenant") == tenant, new.cast("string")).otherwise(columns[c]) for c, new in changed.items()}
    return out.select(*keep, *[value.alias(c) for c, value in columns.items()])


def load_profiles(raw: DataFrame) -> DataFrame:
    """Typed profiles from the contract table (one row per tenant)."""
    header = strip_white_space(F.col("header_structure"))
    return raw.select(
        "tenant",
        F.col("data_kind").alias("kind"),
        F.col("file_name_prefix").alias("prefix"),
        F.col("file_size").cast("bigint").alias("max_bytes"),
        header.alias("header"),
        F.split(header, ",").alias("columns"),
        F.json_object_keys("data_model_json").alias("message_fields"),
        quota_number(F.col("max_messages")).alias("quota"),
        "batch_topic",
        "stream_topic",
        F.concat_ws("/", "batch_database", "collection").alias("batch_destination"),
        F.concat_ws("/", "stream_database", "collection").alias("stream_destination"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profiles with the fields the jobs use, including the shard key and databases."""
    return load_profiles(raw).join(
        raw.select("tenant", "shard_key", "batch_database", "stream_database", "collection"),
        "tenant",
    )


def topic_routes(raw: DataFrame) -> DataFrame:
    """One row per tenant topic: topic, tenant, mode ('batch' or 'stream'), kind, quota."""
    prof = raw.select("tenant", "data_kind", "batch_topic", "stream_topic",
                      quota_number(F.col("max_messages")).alias("quota"))
    batch = prof.select(F.col("batch_topic").alias("topic"), "tenant", F.lit("batch").alias("mode"),
                        F.col("data_kind").alias("kind"), "quota")
    stream = prof.select(F.col("stream_topic").alias("topic"), "tenant", F.lit("stream").alias("mode"),
                         F.col("data_kind").alias("kind"), "quota")
    return batch.unionByName(stream)


def shard_key_value(shard_key: Column, kind_cols: dict[str, Column]) -> Column:
    """The stored column named by ``shard_key``; null counts as ''."""
    expr = None
    for name, col in kind_cols.items():
        expr = F.when(shard_key == name, col) if expr is None else expr.when(shard_key == name, col)
    return F.coalesce(expr, F.lit(""))


# Equivalent SQL (DuckDB), used by the tests, for the typed profiles.
TENANT_PROFILE_LOAD_SQL = r"""
SELECT tenant, data_kind AS kind, file_name_prefix AS prefix, CAST(file_size AS BIGINT) AS max_bytes,
  regexp_replace(header_structure, '\s+', '', 'g') AS header,
  string_split(regexp_replace(header_structure, '\s+', '', 'g'), ',') AS columns,
  json_keys(data_model_json) AS message_fields,
  CAST(regexp_replace(max_messages, '[,\s]', '', 'g') AS BIGINT) AS quota,
  batch_topic, stream_topic, batch_database || '/' || collection AS batch_destination,
  stream_database || '/' || collection AS stream_destination
FROM tenant_profiles
"""
