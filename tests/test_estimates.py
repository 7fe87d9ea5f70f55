"""Sketch-based and learned jobs checked against brute-force answers."""

import json
import math

import duckdb
from pyspark.sql import functions as F

from tenantflow import jobs
from tenantflow.operators import analytics
from tenantflow.plans import stored
from tenantflow.sources.tables import Tables
from tests.compare import duck


def test_approx_distinct_keys_within_error(spark, sf, odd):
    for folder in (sf, odd):
        keyed = stored.batch_stored_keyed(Tables(spark, folder))
        exact = {r["tenant"]: r["n"] for r in keyed.groupBy("tenant").agg(
            F.count_distinct("key_value").alias("n")).collect()}
        for r in jobs.approx_distinct_keys(spark, folder).collect():
            true = exact[r["tenant"]]
            if true < 100:
                assert r["distinct_est"] == true
            assert abs(r["distinct_est"] - true) <= 0.05 * true


def test_theta_sketch_exact_below_capacity(spark):
    df = spark.range(5000).select(F.lit("t").alias("tenant"), (F.col("id") % 3000).cast("string").alias("key_value"))
    row = analytics.approx_distinct_keys(df).first()
    assert row["rows"] == 5000 and row["distinct_est"] == 3000


def _device_counts(spark, folder):
    flat = jobs.messages.flatten_struct(stored.parsed_messages(Tables(spark, folder), "sensors"), "sensors")
    totals = {r["tenant"]: r["n"] for r in flat.groupBy("tenant").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {(r["tenant"], r["dev_id"]): r["c"] for r in
              flat.filter(F.col("dev_id").isNotNull()).groupBy("tenant", "dev_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    return totals, counts


def test_approx_hot_devices_guarantees(spark, sf, odd):
    for folder in (sf, odd):
        totals, counts = _device_counts(spark, folder)
        got = {(r["tenant"], r["dev_id"]): r for r in jobs.approx_hot_devices(spark, folder).collect()}
        for (tenant, dev), c in counts.items():
            total = totals[tenant]
            if c >= 0.05 * total:
                assert (tenant, dev) in got
            if c < 0.04 * total:
                assert (tenant, dev) not in got
        for (tenant, dev), r in got.items():
            assert r["total"] == totals[tenant]
            assert abs(r["est"] - counts[(tenant, dev)]) <= 0.01 * totals[tenant]


def test_misra_gries_bound_with_small_capacity(spark):
    # Made-up skewed traffic: one device sends a third of the rows.
    rows = [("t", "hot" if i % 3 == 0 else f"d{i % 97}") for i in range(6000)]
    df = spark.createDataFrame(rows, "tenant string, dev_id string").repartition(4)
    out = analytics.approx_hot_devices(df, share=0.05, error=0.02, capacity=50).collect()
    by_dev = {r["dev_id"]: r["est"] for r in out}
    assert by_dev["hot"] <= 2000 and by_dev["hot"] >= 2000 - 6000 / 51
    assert out[0]["total"] == 6000


def test_latency_quantiles_rank_error(spark, sf):
    con = duck(sf)
    delays = con.execute("""
        SELECT p.tenant, CASE WHEN m.topic = p.batch_topic THEN 'batch' ELSE 'stream' END AS mode,
          (epoch_us(m."timestamp") - epoch_us(strptime(json_extract_string(decode(m.value), '$.readable_time'),
             '%Y-%m-%dT%H:%M:%S.%fZ'))) / 1000.0 AS d
        FROM topic_messages m JOIN tenant_profiles p ON m.topic IN (p.batch_topic, p.stream_topic)
        WHERE p.data_kind = 'sensors' AND m.value IS NOT NULL AND json_valid(decode(m.value))
          AND json_type(decode(m.value)) = 'OBJECT'
          AND regexp_matches(json_extract_string(decode(m.value), '$.readable_time'),
              '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{6}Z$')
    """).df()
    got = jobs.ingest_latency_quantiles(spark, sf).collect()
    assert got
    for r in got:
        vals = sorted(delays[(delays.tenant == r["tenant"]) & (delays["mode"] == r["mode"])]["d"].tolist())
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks, (name, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_run_duration_model_holdout_error(spark, data_root):
    import os
    for name in ("sf0.01", "sf0.1"):
        pdf = jobs.run_duration_model(spark, os.path.join(data_root, name)).toPandas()
        frac = pdf["held_out"].mean()
        assert 0.15 <= frac <= 0.25
        held = pdf[pdf["held_out"]]
        rel = ((held["predicted_seconds"] - held["seconds"]).abs() / held["seconds"]).median()
        assert rel <= 0.2, rel
        assert (pdf["predicted_seconds"] >= 0).all()


def test_payload_field_profile_brute_force(spark, sf):
    got = {(r["topic"], r["field"]): (r["messages"], r["strings"], r["numbers"],
                                      r["nulls"], r["others"])
           for r in jobs.payload_field_profile(spark, sf).collect()}
    rows = duckdb.sql(f"SELECT topic, value FROM read_parquet('{sf}/topic_messages.parquet')").fetchall()
    expect = {}
    for topic, value in rows:
        if value is None:
            continue
        try:
            obj = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=lambda kv: dict(kv))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            c = expect.setdefault((topic, k), [0, 0, 0, 0, 0])
            c[0] += 1
            if isinstance(v, str):
                c[1] += 1
            elif isinstance(v, bool) or isinstance(v, (dict, list)):
                c[4] += 1
            elif isinstance(v, (int, float)):
                c[2] += 1
            elif v is None:
                c[3] += 1
    assert got == {k: tuple(v) for k, v in expect.items()}
