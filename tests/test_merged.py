"""Reports over batch and stream rows together, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tenantflow.operators import batteries, merged, messages
from tenantflow.plans import reviews

DAY = dt.datetime(2024, 3, 1)
VERSIONS = ("tenant string, listing_id_id_reviewer_id string, date string, reviewer_name string, comments string, at timestamp, "
            "source string, place bigint")


def test_later_versions_update_a_review_whatever_the_order(spark, tmp_path):
    old = [("t", "1-2-3", "2020-01-01", "Al", "old", DAY, "file:1", 1), ("t", "", None, None, "no key", DAY, "file:1", 2)]
    new = [("t", "1-2-3", None, name, None, DAY + dt.timedelta(1), "topic:x:0", n) for n, name in enumerate(("Åsa", "Zoe"))]
    for name, runs in (("forward", (old, new, old + new)), ("backward", (new[:1], old, new + old))):
        root = str(tmp_path / name)
        for rows in runs:
            reviews.merge_reviews(spark.createDataFrame(rows, VERSIONS), root)
        got = [tuple(r) for r in reviews.read_reviews(spark, root).collect()]
        assert got == [("t", "1-2-3", "2020-01-01", "Åsa", "old", DAY + dt.timedelta(1), 3)]
        table = spark.read.parquet(f"{root}/current_reviews").groupBy("run_id").count().collect()
        assert {r["count"] for r in table} == {1}


def test_outages_ignore_order_copies_case_and_bad_times(spark):
    def at(seconds, micros=0):
        return (DAY + dt.timedelta(seconds=seconds, microseconds=micros)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    rows = [("t", at(9000, 1), "aa"), ("t", at(0), "AA"), ("t", at(1800), "aA"), ("t", at(5400), "AA"), ("t", at(5400), "AA"),
            ("t", "2024-03-01", "AA"), ("t", None, "AA"), ("t", at(99999), None), ("t", at(0), "BB")]
    got = merged.device_outages(spark.createDataFrame(rows, "tenant string, time string, dev_id string")).collect()
    assert [(r["dev_id"], r["silence_us"]) for r in got] == [("AA", 3_600_000_001)]


def test_messages_stay_where_they_are_when_the_quota_is_applied(spark):
    sent = spark.range(0, 400, 1, 4).select(
        F.when(F.col("id") % 10 == 0, "quiet").otherwise("busy").alias("tenant"), F.timestamp_seconds("id").alias("timestamp"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.spark_partition_id().alias("task"))
    left = spark.createDataFrame([("quiet", 50), ("busy", 90)], "tenant string, left bigint")
    got = messages.within_quota(sent, left).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.offset for r in got if not r.over) == [i for i in range(400) if i % 10 == 0 or i < 100]
    assert all(r.now == r.task for r in got)


def test_only_counted_messages_use_up_the_quota(spark):
    # Made-up messages: the first two of a tenant's stream are within its quota, whatever its batch topic holds.
    sent = spark.createDataFrame([(t, mode, at, 0, at) for t in ("a", None) for at in range(5) for mode in ("stream", "batch", None)],
                                 "tenant string, mode string, timestamp int, partition int, offset int")
    got = messages.within_quota(sent, spark.createDataFrame([("a", 2)], "tenant string, left bigint"), F.col("mode") == "stream").collect()
    assert len(got) == 30 and sorted((r.tenant, r.mode, r.offset) for r in got if r.over) == [("a", "stream", at) for at in (2, 3, 4)]


def test_a_longer_delay_never_drops_more(spark, odd):
    from tenantflow.sources.tables import Tables
    t = Tables(spark, odd)
    by_delay = [{tuple(r)[:3]: (r["dropped"], r["needed_us"]) for r in
                 messages.stream_late_drops(t.topic_messages, t.tenant_profiles, delay).collect()} for delay in (0, 600, 7200)]
    for hour, (dropped, needed) in by_delay[0].items():
        later = [by_delay[i][hour][0] for i in (1, 2)]
        assert dropped >= later[0] >= later[1]
        assert needed >= 7200 * 1_000_000 or later[1] == 0
    assert sum(d for d, _ in by_delay[0].values()) > sum(d for d, _ in by_delay[2].values())


def test_batteries_fall_to_the_limit_on_a_line(spark):
    day = 86_400_000
    def read(dev, *points):
        return [("t", str(1_700_000_000_000 + at * day), str(mv), dev) for at, mv in points]
    rows = [*read("aa", (0, 3000), (1, 2900)), *read("AA", (1, 2900), (2, 2800)), *read("flat", (0, 2700), (1, 2700), (2, 2700)), *read("one", (0, 2700)),
            *read("done", (0, 2600), (2, 2400)), *read("NaN", (0, 1)), *read(None, (0, 1)), ("t", "170000000000", "2000", "aa"), ("t", None, "2000", "aa"),
            ("t", "1700000000000", "-1", "aa"), ("t", "1700000000000", "2.5", "aa"), ("t", "1700000000000\n", "2500", "aa")]
    found = {r.dev_id: (r.readings, r.mv_per_day and round(r.mv_per_day, 6), r.days_left and round(r.days_left, 6))
             for r in batteries.battery_forecast(spark.createDataFrame(rows, "tenant string, time string, battery string, dev_id string")).collect()}
    assert found == {"AA": (3, -100, 3), "FLAT": (3, 0, None), "ONE": (1, None, None), "DONE": (2, -100, -1)}
