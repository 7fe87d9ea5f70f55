"""When the battery of each tag runs low, from the voltages in all of its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.functions.text import NULL_TOKENS, is_missing
from tenantflow.operators.admission import ADMIT_FILES_SQL
from tenantflow.operators.merged import upper_ascii
from tenantflow.operators.messages import parsed_sql
from tenantflow.profiles import BATTERY_FIELDS

#: Millivolts at which a battery has to be changed.
LOW = 2500
DAY_MS = 86_400_000.0


def battery_forecast(readings: DataFrame, low: int = LOW) -> DataFrame:
    """The least-squares line of battery over time for each tag, and the days until it reaches ``low``.

    Readings (tenant, and time in epoch milliseconds, battery in millivolts and
    dev_id as text) without a whole number in either or without a device are left
    out; equal ones count once, device names in any case. Days count from the
    last reading and are negative if the line was at ``low`` before. They are
    null unless the voltage falls. Whether it does is decided on exact sums,
    since a flat line in floating point may seem to fall.
    """
    once = readings.filter(F.col("time").rlike(r"^[0-9]{13}\z") & F.col("battery").rlike(r"^[0-9]{1,5}\z") & ~is_missing(F.col("dev_id"))) \
        .select("tenant", upper_ascii(F.col("dev_id")).alias("dev_id"), F.col("time").cast("decimal(13,0)").alias("x"),
                F.col("battery").cast("decimal(5,0)").alias("y")).distinct()
    sums = once.groupBy("tenant", "dev_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("x").alias("last"), F.min("x").alias("first"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.var_pop(F.col("x").cast("double")).alias("spread"))
    n = F.col("readings").cast("decimal(10,0)")
    fall = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    line = sums.withColumn("fall", fall) \
        .withColumn("slope", F.when(F.col("last") > F.col("first"), F.col("fall") / F.col("readings") / F.col("readings") / F.col("spread") * DAY_MS))
    since_mean = (n * F.col("last") - F.col("sx")).cast("double") / F.col("readings") / DAY_MS
    above = (F.col("sy") - n * F.lit(low)).cast("double") / F.col("readings")
    return line.select("tenant", "dev_id", "readings", F.timestamp_millis(F.col("last").cast("bigint")).alias("last_seen"),
                       F.col("slope").alias("mv_per_day"), F.when(F.col("fall") < 0, -above / F.col("slope") - since_mean).alias("days_left"))


# Equivalent SQL (DuckDB), used by the tests. Times count from a tag's first reading there, so that products stay whole numbers.
_MISSING = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))
BATTERY_FORECAST_SQL = f"""
WITH texts AS MATERIALIZED (
  SELECT a.tenant, r.time, r.battery, r.dev_id FROM sensor_rows r JOIN ({ADMIT_FILES_SQL}) a USING (file_id)
    JOIN tenant_profiles p ON p.tenant = a.tenant WHERE a.reason IS NULL AND p.data_kind = 'sensors'
  UNION ALL SELECT tenant, time, battery, dev_id FROM ({parsed_sql('sensors', fields=BATTERY_FIELDS)})),
once AS (
  SELECT DISTINCT tenant, translate(dev_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS dev_id,
    TRY_CAST(time AS BIGINT) AS t, TRY_CAST(battery AS BIGINT) AS y
  FROM texts WHERE regexp_full_match(time, '[0-9]{{13}}') AND regexp_full_match(battery, '[0-9]{{1,5}}') AND dev_id NOT IN ({_MISSING})),
shifted AS (SELECT *, CAST(t - min(t) OVER (PARTITION BY tenant, dev_id) AS HUGEINT) AS x FROM once),
sums AS (
  SELECT tenant, dev_id, count(*) AS n, max(t) AS last, max(x) AS xl, sum(x) AS sx, sum(y) AS sy,
    count(*) * sum(x * y) - sum(x) * sum(y) AS num, count(*) * sum(x * x) - sum(x) * sum(x) AS den
  FROM shifted GROUP BY ALL)
SELECT tenant, dev_id, n AS readings, make_timestamp(last * 1000) AS last_seen,
  CASE WHEN den > 0 THEN num::DOUBLE / den::DOUBLE * 86400000 END AS mv_per_day,
  CASE WHEN den > 0 AND num < 0
    THEN (({LOW} - sy::DOUBLE / n) / (num::DOUBLE / den::DOUBLE) - (xl::DOUBLE - sx::DOUBLE / n)) / 86400000 END AS days_left
FROM sums
"""
