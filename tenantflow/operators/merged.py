"""Tables over a tenant's batch and stream rows together: current reviews, climate and silent tags.

Both sides may hold the same reading or review, in any order. Results depend
only on the rows themselves, so late, repeated and reordered input is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.operators.analytics import parse_iso_micros

REVIEW_KEY = ("tenant", "listing_id_id_reviewer_id")
REVIEW_FIELDS = ("date", "reviewer_name", "comments")
CLIMATE = ("temperature", "humidity", "pressure")
DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def review_states(versions: DataFrame) -> DataFrame:
    """Each version (key, fields and its time ``at``) as a state that :func:`merge_states` can combine.

    A state keeps every field with its time. Versions with the empty key name no review and go.
    """
    return versions.filter(F.col(REVIEW_KEY[1]) != "").select(
        *REVIEW_KEY, *[F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value"))).alias(c) for c in REVIEW_FIELDS],
        F.col("at").alias("updated_at"), F.lit(1).cast("bigint").alias("versions"))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per review: of each field the latest value, of equally late ones the greatest.

    Merging is associative, so Spark combines before the shuffle and states of
    several runs can be merged again.
    """
    return states.groupBy(*REVIEW_KEY).agg(*[F.max(c).alias(c) for c in (*REVIEW_FIELDS, "updated_at")],
                                           F.sum("versions").alias("versions"))


def current_reviews(states: DataFrame) -> DataFrame:
    """The current state of every review, one row each."""
    return merge_states(states).select(*REVIEW_KEY, *[F.col(c)["value"].alias(c) for c in REVIEW_FIELDS],
                                       "updated_at", "versions")


def upper_ascii(c: Column) -> Column:
    """``c`` with a to z as capitals and all else as it is."""
    return F.translate(c, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _timed(readings: DataFrame) -> DataFrame:
    """Readings with a real time, as ``at``, and the device in upper case."""
    return readings.withColumn("at", parse_iso_micros(F.col("time"))).filter(F.col("at").isNotNull()) \
        .withColumn("dev_id", upper_ascii(F.col("dev_id")))


def sensor_climate_hourly(readings: DataFrame) -> DataFrame:
    """Means and extremes per tenant, device and UTC hour; equal readings count once.

    Text that is no number counts as null, and so does a number beyond the range of doubles.
    """
    def number(c: str) -> Column:
        value = F.when(F.col(c).rlike(DECIMAL_RE), F.col(c).cast("double"))
        return F.when(F.abs(value) < float("inf"), value).alias(c)

    once = _timed(readings).select("tenant", "dev_id", "at", *[number(c) for c in CLIMATE]).distinct()
    return once.groupBy("tenant", "dev_id", F.date_trunc("hour", "at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"), F.avg("pressure").alias("avg_pressure"))


def device_outages(readings: DataFrame, gap: int = 3600) -> DataFrame:
    """Times of more than ``gap`` seconds between two successive readings of a device.

    Time is cut into slots of ``gap`` seconds. No outage fits into a slot, so
    the first and last reading of each slot suffice, and only those are put in
    order: a busy device costs no more than a quiet one.
    """
    if gap < 1:
        raise ValueError("gap must be at least one second")
    slots = _timed(readings).filter(F.col("dev_id").isNotNull()) \
        .groupBy("tenant", "dev_id", F.floor(F.unix_micros("at") / F.lit(gap * 1_000_000)).alias("slot")) \
        .agg(F.min("at").alias("silent_until"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("tenant", "dev_id").orderBy("slot"))
    return slots.withColumn("silent_from", before) \
        .withColumn("silence_us", F.unix_micros("silent_until") - F.unix_micros("silent_from")) \
        .filter(F.col("silence_us") > gap * 1_000_000) \
        .select("tenant", "dev_id", "silent_from", "silent_until", "silence_us")


# Equivalent SQL (DuckDB), used by the tests.
def _sql():
    from tenantflow.operators.messages import BATCH_TOPIC_SENSORS_SQL, QUOTA_RANKS_SQL, STREAM_SENSORS_SQL, parsed_sql
    from tenantflow.plans.stored import BATCH_SENSORS_SQL, COMPLETE_REVIEWS_SQL
    fields = "tenant, concat_ws('-', listing_id, id, reviewer_id) AS k, date, reviewer_name, comments"
    versions = f"""
SELECT {fields}, modification_time AS ts FROM ({COMPLETE_REVIEWS_SQL})
UNION ALL SELECT {fields}, "timestamp" FROM ({parsed_sql('reviews', 'batch')})
UNION ALL SELECT {fields}, "timestamp" FROM ({parsed_sql('reviews', 'stream')})
  SEMI JOIN (SELECT topic, "partition", "offset" FROM ({QUOTA_RANKS_SQL}) WHERE rank <= quota) USING (topic, "partition", "offset")
"""
    latest = ", ".join(f"(array_agg({c} ORDER BY ts DESC, encode({c}) DESC) FILTER (WHERE {c} IS NOT NULL))[1] AS {c}"
                       for c in REVIEW_FIELDS)
    current = f"""
SELECT tenant, k AS listing_id_id_reviewer_id, {latest}, max(ts) AS updated_at, count(*) AS versions
FROM ({versions}) WHERE k <> '' GROUP BY tenant, k
"""
    cols = "tenant, time, humidity, pressure, temperature, dev_id"
    pattern = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z"
    readings = f"""
SELECT * EXCLUDE (dev_id), translate(dev_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS dev_id,
  CASE WHEN regexp_full_match(time, '{pattern}') THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ') END AS ts
FROM (SELECT {cols} FROM ({BATCH_SENSORS_SQL}) UNION ALL SELECT {cols} FROM ({BATCH_TOPIC_SENSORS_SQL})
  UNION ALL SELECT {cols} FROM ({STREAM_SENSORS_SQL}))
"""
    numbers = ", ".join(f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                        f"THEN TRY_CAST({c} AS DOUBLE) END AS {c}" for c in CLIMATE)
    climate = f"""
SELECT tenant, dev_id, date_trunc('hour', ts) AS hour, count(*) AS readings, avg(temperature) AS avg_temperature,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
  avg(pressure) AS avg_pressure
FROM (SELECT DISTINCT tenant, dev_id, ts, {numbers} FROM ({readings}) WHERE ts IS NOT NULL) GROUP BY 1, 2, 3
"""
    outages = f"""
SELECT tenant, dev_id, silent_from, ts AS silent_until, epoch_us(ts) - epoch_us(silent_from) AS silence_us
FROM (SELECT *, lag(ts) OVER (PARTITION BY tenant, dev_id ORDER BY ts) AS silent_from
      FROM (SELECT DISTINCT tenant, dev_id, ts FROM ({readings}) WHERE ts IS NOT NULL AND dev_id IS NOT NULL))
WHERE epoch_us(ts) - epoch_us(silent_from) > 3600000000
"""
    return current, climate, outages


CURRENT_REVIEWS_SQL, SENSOR_CLIMATE_HOURLY_SQL, DEVICE_OUTAGES_SQL = _sql()
