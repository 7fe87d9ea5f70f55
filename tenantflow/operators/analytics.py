"""Reports over stored rows and message traffic: skew, heavy hitters, activity, duplicates.

Aggregations are written so that Spark combines map-side before the shuffle,
and top-k filters let Spark insert a per-partition group limit, so a hot key
or tenant never moves all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
ISO_MICROS_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\z"
DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"


def parse_iso_micros(c: F.Column) -> F.Column:
    """Instant of text written yyyy-MM-ddTHH:mm:ss.ffffffZ (UTC), else null."""
    return F.when(c.rlike(ISO_MICROS_RE), F.try_to_timestamp(c, F.lit(ISO_MICROS)))


def parse_day(c: F.Column) -> F.Column:
    """Date of text written yyyy-MM-dd that names a real calendar day, else null."""
    return F.when(c.rlike(DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def key_skew(keyed: DataFrame) -> DataFrame:
    """Rows, distinct keys and the heaviest key (ties: smallest value) per tenant."""
    per_key = keyed.groupBy("tenant", "key_value").agg(F.count(F.lit(1)).alias("_c"))
    agg = per_key.groupBy("tenant").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min(F.struct((-F.col("_c")).alias("neg"), F.col("key_value").alias("k"))).alias("_top"))
    return agg.select("tenant", "rows", "keys", F.col("_top.k").alias("top_key"),
                      (-F.col("_top.neg")).cast("bigint").alias("top_rows"),
                      ((-F.col("_top.neg")) / F.col("rows")).alias("top_share"))


def hot_keys_topk(stored_sensors: DataFrame, k: int = 10) -> DataFrame:
    """Each tenant's ``k`` devices with most stored rows; ties by dev_id byte order."""
    per_dev = stored_sensors.groupBy("tenant", "dev_id").agg(F.count(F.lit(1)).alias("readings"))
    totals = per_dev.groupBy("tenant").agg(F.sum("readings").alias("_total"))
    w = Window.partitionBy("tenant").orderBy(F.col("readings").desc(), F.col("dev_id").asc_nulls_first())
    top = per_dev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "tenant").select(
        "tenant", F.col("rank").cast("int").alias("rank"), "dev_id", "readings",
        (F.col("readings") / F.col("_total")).alias("share"))


def approx_distinct_keys(keyed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Rows and estimated distinct shard-key values per tenant, in bounded memory.

    A theta sketch holds at most 2^lg_nom_entries hashes per tenant: it is
    exact below that many distinct values and has about 1/sqrt(2^lg) relative
    standard error above (0.8% at the default).
    """
    return keyed.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("key_value", lg_nom_entries)).cast("bigint").alias("distinct_est"))


def approx_hot_devices(readings: DataFrame, share: float = 0.05, error: float = 0.005,
                       capacity: int | None = None) -> DataFrame:
    """Devices with at least ``share`` of their tenant's messages, in one bounded pass.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters per
    tenant (default 1/error). Summed summaries under-count each device by at
    most error * total, so reporting est >= (share - error) * total returns
    every device at ``share`` or above and none below share - 2 * error.
    ``readings`` needs columns tenant and dev_id (null dev_id counts only in
    the total).
    """
    cap = capacity or int(round(1 / error))

    def misra_gries(batches):
        # Per-partition summary per tenant with ``cap`` counters: each kept count
        # under-estimates the true one by at most n/(cap+1), n being the tenant's
        # rows in this partition. Also emits the exact row count per tenant.
        # Defined here (not at module level) so it ships to executors by value.
        import pandas as pd
        summaries, totals = {}, {}
        for pdf in batches:
            for tenant, grp in pdf.groupby("tenant", sort=False):
                totals[tenant] = totals.get(tenant, 0) + len(grp)
                counts = grp["dev_id"].dropna().value_counts()
                cur = summaries.get(tenant)
                merged = counts if cur is None else cur.add(counts, fill_value=0)
                if len(merged) > cap:
                    cut = merged.nlargest(cap + 1).iloc[-1]
                    merged = merged[merged > cut] - cut
                summaries[tenant] = merged
        for tenant, counts in summaries.items():
            yield pd.DataFrame({"tenant": tenant, "dev_id": counts.index.astype(str),
                                "est": counts.values.astype("int64"), "is_total": False})
        for tenant, n in totals.items():
            yield pd.DataFrame({"tenant": [tenant], "dev_id": [None], "est": [n], "is_total": [True]})

    summary = readings.select("tenant", "dev_id").mapInPandas(
        misra_gries, "tenant string, dev_id string, est long, is_total boolean")
    # One aggregation and a window over its few rows: a join of totals and estimates would read the messages twice.
    sums = summary.groupBy("tenant", "dev_id", "is_total").agg(F.sum("est").alias("est"))
    total = F.max(F.when(F.col("is_total"), F.col("est"))).over(Window.partitionBy("tenant"))
    out = sums.withColumn("total", total).filter(~F.col("is_total"))
    return out.filter(F.col("est") >= (share - error) * F.col("total")) \
        .select("tenant", "dev_id", F.col("est").cast("bigint"), F.col("total").cast("bigint"))


def device_activity(stored_sensors: DataFrame) -> DataFrame:
    """Readings, first and last valid reading time and unparsed times per device."""
    ts = parse_iso_micros(F.col("time"))
    return stored_sensors.groupBy("tenant", "dev_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
        F.count_if(ts.isNull()).alias("bad_times"))


def listing_activity(stored_reviews_raw: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and first and last valid review date per listing."""
    day = parse_day(F.col("date"))
    return stored_reviews_raw.groupBy("tenant", "listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("reviewer_id").alias("reviewers"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def row_digest(columns: list[str]) -> list[F.Column]:
    """A 192-bit digest of the values of ``columns`` (nulls equal, null differs from '').

    ``to_json`` of the struct names every non-null field, so two rows give the
    same text only when they are equal; md5 of that text plus an xxhash64 of
    the values stands in for the row in shuffles, whatever the text sizes.
    """
    cols = [F.col(c) for c in columns]
    return [F.md5(F.to_json(F.struct(*cols))).alias("_d1"), F.xxhash64(*cols).alias("_d2")]


def duplicate_rows_report(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Stored, distinct and repeated rows and the most copies of one row per tenant.

    Rows are compared on ``columns`` (nulls equal) through a fixed-size
    digest; the first aggregation combines map-side, so repeated rows shrink
    before the shuffle and long texts never cross it.
    """
    copies = stored.groupBy("tenant", *row_digest(columns)).agg(F.count(F.lit(1)).alias("_c"))
    return copies.groupBy("tenant").agg(
        F.sum("_c").cast("bigint").alias("stored"), F.count(F.lit(1)).alias("distinct"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.max("_c").cast("bigint").alias("top_copies"))


def key_collisions(stored_reviews: DataFrame) -> DataFrame:
    """Review keys shared by rows with different (date, reviewer_name, comments)."""
    triples = stored_reviews.groupBy("tenant", "listing_id_id_reviewer_id",
                                     *row_digest(["date", "reviewer_name", "comments"])) \
        .agg(F.count(F.lit(1)).alias("_c"))
    per_key = triples.groupBy("tenant", "listing_id_id_reviewer_id").agg(
        F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return per_key.filter(F.col("variants") > 1)


def tenant_usage_daily(dated: DataFrame) -> DataFrame:
    """Stored rows per tenant, mode and UTC day (``dated`` has tenant, mode, ts)."""
    return dated.groupBy("tenant", "mode", F.to_date("ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def ingest_latency_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90 and p99 of delay_ms per tenant and mode.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    about 1/accuracy of the count.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    agg = delays.groupBy("tenant", "mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("tenant", "mode", "n", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"))


def _usage_sql():
    from tenantflow.operators.messages import STREAM_REVIEWS_SQL, STREAM_SENSORS_SQL, parsed_sql
    from tenantflow.plans.stored import BATCH_REVIEWS_SQL, COMPLETE_ALL_SQL
    stream = (f"SELECT tenant, \"timestamp\" AS ts FROM ({parsed_sql('reviews', 'stream')}) "
              f"SEMI JOIN ({STREAM_REVIEWS_SQL}) USING (topic, \"partition\", \"offset\") UNION ALL "
              f"SELECT tenant, \"timestamp\" FROM ({parsed_sql('sensors', 'stream')}) "
              f"SEMI JOIN ({STREAM_SENSORS_SQL}) USING (topic, \"partition\", \"offset\")")
    usage = f"""
SELECT tenant, 'batch' AS mode, CAST(modification_time AS DATE) AS day, count(*) AS rows FROM ({COMPLETE_ALL_SQL}) GROUP BY ALL
UNION ALL SELECT tenant, 'stream', CAST(ts AS DATE), count(*) FROM ({stream}) GROUP BY ALL
"""
    from tenantflow.operators.messages import BATCH_TOPIC_REVIEWS_SQL
    cols = "tenant, listing_id_id_reviewer_id, date, reviewer_name, comments"
    collisions = f"""
WITH s AS (SELECT {cols} FROM ({BATCH_REVIEWS_SQL}) UNION ALL SELECT {cols} FROM ({BATCH_TOPIC_REVIEWS_SQL})
           UNION ALL SELECT {cols} FROM ({STREAM_REVIEWS_SQL})),
t AS (SELECT tenant, listing_id_id_reviewer_id, count(*) AS c FROM s
           GROUP BY tenant, listing_id_id_reviewer_id, date, reviewer_name, comments)
SELECT tenant, listing_id_id_reviewer_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS variants FROM t
GROUP BY tenant, listing_id_id_reviewer_id HAVING count(*) > 1
"""
    return usage, collisions


TENANT_USAGE_DAILY_SQL, KEY_COLLISIONS_SQL = _usage_sql()
