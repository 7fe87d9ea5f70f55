"""Run log: typed runs, throughput, per-tenant statistics, outliers and a duration model.

Log lines come from both batch (``exec Time``) and stream (``exec``) layouts,
loaded by position into one table: log_name, stamp, sleep, chunk, total,
exec_minutes, status. The tenant and mode are only in the log name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.operators.ranking import exact_median, sequence_number
from tenantflow.profiles import topic_routes

HEADER_STAMP = "timestamp"
LOG_NAME_PATTERN = r"^(batch|stream)_log_(.+)\.csv$"
LOCAL_OFFSET = "+01:00"


def log_lines(run_log: DataFrame) -> DataFrame:
    """Log lines without repeated header lines."""
    return run_log.filter(F.col("stamp") != HEADER_STAMP)


def run_throughput(run_log: DataFrame) -> DataFrame:
    """Duration in minutes and seconds and rows per second of every logged line."""
    lines = log_lines(run_log)
    seconds = F.col("exec_minutes") * 60
    rate = F.when(seconds != 0, F.col("total") / seconds)
    return lines.select("log_name", "stamp", "total", F.col("exec_minutes").alias("minutes"),
                        seconds.alias("seconds"), rate.alias("rate"))


def normalize_runs(run_log: DataFrame, profiles_raw: DataFrame, keep_stamp: bool = False) -> DataFrame:
    """One typed row per distinct run: tenant, mode, topic, finished_at (UTC), seconds.

    Lines written twice count once. The stamp is local time (UTC+1); one that
    does not parse gives a null ``finished_at``.
    """
    lines = log_lines(run_log).distinct()
    mode = F.regexp_extract("log_name", LOG_NAME_PATTERN, 1)
    topic = F.regexp_extract("log_name", LOG_NAME_PATTERN, 2)
    local = F.try_to_timestamp(F.col("stamp"), F.lit("yyyyMMdd_HHmmss"))
    lines = lines.select(
        F.when(mode != "", mode).alias("mode"), F.when(topic != "", topic).alias("topic"),
        F.to_utc_timestamp(local, LOCAL_OFFSET).alias("finished_at"),
        "stamp", "sleep", "chunk", "total", (F.col("exec_minutes") * 60).alias("seconds"),
        "exec_minutes", "status")
    owners = topic_routes(profiles_raw).select("topic", "tenant").distinct()
    runs = lines.join(owners, "topic", "left")
    cols = ["tenant", "mode", "topic", "finished_at", "sleep", "chunk", "total", "seconds", "status"]
    if keep_stamp:
        cols += ["stamp", "exec_minutes"]
    return runs.select(*cols)


def tenant_log_stats(runs: DataFrame) -> DataFrame:
    """Runs, failures, rows, seconds and rate per (tenant, mode), per tenant and overall."""
    agg = runs.rollup("tenant", "mode").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum("total").cast("bigint").alias("rows"),
        F.sum("seconds").alias("seconds"),
        F.grouping_id().alias("_gid"))
    # A detail row for runs of an unknown topic would look like a subtotal; keep true groups only.
    agg = agg.filter((F.col("_gid") == 3) | F.col("tenant").isNotNull())
    rate = F.when(F.col("seconds") != 0, F.col("rows") / F.col("seconds"))
    return agg.select("tenant", "mode", "runs", "failed", "rows", "seconds", rate.alias("rate"))


def run_rate_outliers(runs: DataFrame, k: float = 3.0) -> DataFrame:
    """Runs whose rate is more than ``k`` median absolute deviations from the median.

    Medians are exact, computed by distributed ranking per (tenant, mode).
    """
    valid = runs.filter(F.col("total").isNotNull() & F.col("exec_minutes").isNotNull()
                        & (F.col("seconds") > 0)) \
        .withColumn("rate", F.col("total") / F.col("seconds"))
    keys = ["tenant", "mode"]
    # Null tenants (unknown topics) form their own group.
    valid = valid.withColumn("_t", F.coalesce("tenant", F.lit("\u0000"))) \
        .withColumn("_m", F.coalesce("mode", F.lit("\u0000")))
    med = exact_median(valid, ["_t", "_m"], "rate", "median_rate")
    dev = valid.join(med, ["_t", "_m"]).withColumn("_dev", F.abs(F.col("rate") - F.col("median_rate")))
    mad = exact_median(dev, ["_t", "_m"], "_dev", "mad")
    out = dev.join(mad, ["_t", "_m"])
    far = F.when(F.col("mad") > 0, F.col("_dev") > k * F.col("mad")).otherwise(F.col("_dev") != 0)
    return out.filter(far).select(*keys, "stamp", "total", "rate", "median_rate", "mad")


def run_duration_model(runs: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit run seconds from rows, chunk, sleep, tenant and mode; report held-out runs too.

    Duration is modelled per mode as a start-up cost plus per-row, per-chunk
    and pacing costs (rows x sleep, rows x sleep / chunk), and a start-up cost
    of the tenant: a weighted linear
    regression (weights 1/seconds^2, so the fit minimises relative error). About ``holdout`` of the runs, picked by a seeded
    hash, are left out of the fit. The normal-equation solver aggregates
    per-partition Gram matrices, so the fit is distributed.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = runs.filter((F.col("status") == "ok") & F.col("total").isNotNull() & (F.col("seconds") > 0)) \
        .withColumn("_h", F.xxhash64(F.lit(seed), "tenant", "mode", "topic", "stamp", "sleep", "chunk",
                                     "total", "seconds", "status"))
    ranked = sequence_number(train, [], ["_h", "stamp", "total", "seconds"], "_r")
    # Every fifth run in hash order is held out: a seeded random fifth of the runs.
    period = max(int(round(1 / holdout)), 2)
    data = ranked.withColumn("held_out", F.pmod(F.col("_r"), F.lit(period)) == 0)
    total = F.col("total").cast("double")
    sleep = F.coalesce(F.col("sleep"), F.lit(0)).cast("double")
    chunk = F.greatest(F.coalesce(F.col("chunk"), F.lit(1)), F.lit(1)).cast("double")
    # Per mode: start-up cost, per-row cost, per-row pause, pause per chunk, per-chunk cost.
    terms = {"one": F.lit(1.0), "rows": total, "rows_sleep": total * sleep,
             "rows_sleep_per_chunk": total * sleep / chunk, "rows_per_chunk": total / chunk}
    cols = []
    for mode in ("batch", "stream"):
        is_mode = (F.col("mode") == mode).cast("double")
        for name, term in terms.items():
            data = data.withColumn(f"f_{mode}_{name}", term * is_mode)
            cols.append(f"f_{mode}_{name}")
    # Start-up cost of each tenant beside the first one, whose cost is that of its mode.
    tenants = sorted(r.tenant for r in data.select("tenant").distinct().collect() if r.tenant is not None)
    for i, tenant in enumerate(tenants[1:]):
        data = data.withColumn(f"f_tenant_{i}", F.coalesce((F.col("tenant") == tenant).cast("double"), F.lit(0.0)))
        cols.append(f"f_tenant_{i}")
    data = data.withColumn("_w", 1.0 / (F.col("seconds") * F.col("seconds")))
    assembled = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(data)
    model = LinearRegression(featuresCol="features", labelCol="seconds", weightCol="_w",
                             fitIntercept=False, regParam=0.0, solver="normal") \
        .fit(assembled.filter(~F.col("held_out")))
    pred = model.transform(assembled)
    return pred.select("tenant", "mode", "stamp", "total", "seconds",
                       F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_seconds"), "held_out")


# Equivalent SQL (DuckDB), used by the tests, for the run log reports.
RUN_THROUGHPUT_SQL = """
SELECT log_name, stamp, total, exec_minutes AS minutes, exec_minutes * 60 AS seconds,
  CASE WHEN exec_minutes * 60 <> 0 THEN total / (exec_minutes * 60) END AS rate
FROM run_log WHERE stamp <> 'timestamp'
"""

_RUNS_SQL = r"""
WITH owners AS (SELECT DISTINCT topic, tenant FROM (
    SELECT batch_topic AS topic, tenant FROM tenant_profiles UNION ALL SELECT stream_topic, tenant FROM tenant_profiles)),
lines AS (SELECT DISTINCT * FROM run_log WHERE stamp <> 'timestamp')
SELECT o.tenant, nullif(regexp_extract(log_name, '^(batch|stream)_log_(.+)\.csv$', 1), '') AS mode,
  nullif(regexp_extract(log_name, '^(batch|stream)_log_(.+)\.csv$', 2), '') AS topic,
  try_strptime(stamp, '%Y%m%d_%H%M%S') - INTERVAL 1 HOUR AS finished_at,
  sleep, chunk, total, exec_minutes * 60 AS seconds, status, stamp, exec_minutes
FROM lines l LEFT JOIN owners o ON o.topic = regexp_extract(l.log_name, '^(batch|stream)_log_(.+)\.csv$', 2)
"""

RUN_LOG_NORMALIZE_SQL = f"SELECT tenant, mode, topic, finished_at, sleep, chunk, total, seconds, status FROM ({_RUNS_SQL})"

TENANT_LOG_STATS_SQL = f"""
SELECT tenant, mode, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
  CAST(sum(total) AS BIGINT) AS rows, sum(seconds) AS seconds,
  CASE WHEN sum(seconds) <> 0 THEN sum(total) / sum(seconds) END AS rate
FROM ({_RUNS_SQL}) GROUP BY ROLLUP (tenant, mode)
"""

RUN_RATE_OUTLIERS_SQL = f"""
WITH v AS (SELECT *, total / seconds AS rate FROM ({_RUNS_SQL})
           WHERE total IS NOT NULL AND exec_minutes IS NOT NULL AND seconds > 0),
m AS (SELECT tenant, mode, median(rate) AS median_rate FROM v GROUP BY ALL),
d AS (SELECT v.*, m.median_rate, abs(v.rate - m.median_rate) AS dev FROM v JOIN m
      ON v.tenant IS NOT DISTINCT FROM m.tenant AND v.mode IS NOT DISTINCT FROM m.mode),
a AS (SELECT tenant, mode, median(dev) AS mad FROM d GROUP BY ALL)
SELECT d.tenant, d.mode, d.stamp, d.total, d.rate, d.median_rate, a.mad FROM d JOIN a
  ON d.tenant IS NOT DISTINCT FROM a.tenant AND d.mode IS NOT DISTINCT FROM a.mode
WHERE CASE WHEN a.mad > 0 THEN d.dev > 3 * a.mad ELSE d.dev <> 0 END
"""
