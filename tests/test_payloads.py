"""JSON payloads of encoded and published records, checked by parsing them back."""

import json

from pyspark.sql import functions as F

from tenantflow import jobs
from tenantflow.plans import batch, stored
from tenantflow.profiles import REVIEW_COLUMNS, SENSOR_COLUMNS
from tenantflow.sources.tables import Tables


def _records(spark, folder, kind):
    t = Tables(spark, folder)
    df = stored.complete_reviews(t) if kind == "reviews" else stored.complete_sensors(t)
    return {(r["file_id"], r["line_no"]): r for r in df.collect()}


def test_json_encode_round_trip(spark, sf, odd):
    for folder in (sf, odd):
        recs = _records(spark, folder, "reviews")
        out = jobs.json_encode(spark, folder).collect()
        assert len(out) == len(recs)
        for r in out:
            rec = recs[(r["file_id"], r["line_no"])]
            expect = {c: rec[c] for c in REVIEW_COLUMNS}
            if rec["extra_name"] is not None:
                expect[rec["extra_name"]] = rec["extra"]
            assert json.loads(r["payload"]) == expect


def test_feed_and_publish_payloads(spark, sf):
    recs = {**_records(spark, sf, "reviews"), **_records(spark, sf, "sensors")}
    fed = jobs.feed_stream_topic(spark, sf).collect()
    assert len(fed) == len(recs)
    topics = {r["tenant"]: r["stream_topic"] for r in Tables(spark, sf).tenant_profiles.collect()}
    for r in fed:
        rec = recs[(r["file_id"], r["line_no"])]
        cols = SENSOR_COLUMNS if "readable_time" in rec.asDict() else REVIEW_COLUMNS
        expect = {c: rec[c] for c in cols}
        if rec["extra_name"] is not None:
            expect[rec["extra_name"]] = rec["extra"]
        assert json.loads(r["payload"]) == expect
        assert r["topic"] == topics[r["tenant"]]


def test_topic_publish_offsets_gap_free(spark, sf):
    pub = jobs.topic_publish(spark, sf)
    assert pub.filter(~F.col("partition").isin(0, 1, 2) | F.col("key").isNotNull()).count() == 0
    per = pub.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"),
                                                F.max("offset").alias("hi"),
                                                F.count_distinct("offset").alias("d")).collect()
    for r in per:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
    sensors = _records(spark, sf, "sensors")
    assert pub.count() == len(sensors)
    payloads = sorted(json.dumps(json.loads(r["payload"]), sort_keys=True) for r in pub.collect())
    expect = []
    for rec in sensors.values():
        obj = {c: rec[c] for c in SENSOR_COLUMNS}
        if rec["extra_name"] is not None:
            obj[rec["extra_name"]] = rec["extra"]
        expect.append(json.dumps(obj, sort_keys=True))
    assert payloads == sorted(expect)


def test_numbered_payloads_stay_where_they_are(spark):
    # Made-up sensor records: equal ones, one without a line number and one of a file without a time.
    lines = [*range(40), 7, None]
    rows = [(tenant, file_id, n, None if file_id == 3 else "2024-03-01 08:00:00", f"/in/{file_id}.csv", None, None, *["1"] * len(SENSOR_COLUMNS))
            for tenant, file_id in (("tenant-1", 1), ("tenant-1", 2), ("tenant-2", 3)) for n in lines]
    schema = "tenant string, file_id long, line_no long, modification_time string, path string, extra_name string, extra string"
    complete = spark.createDataFrame(rows, ", ".join([schema, *[f"{c} string" for c in SENSOR_COLUMNS]]))
    profiles = spark.createDataFrame([("tenant-1", "live-1"), ("tenant-2", "live-2")], "tenant string, stream_topic string")
    base = spark.createDataFrame([("live-1", p, 100) for p in range(3)], "topic string, partition int, next_offset long")
    found = batch.publish_messages(complete, "sensors", profiles, base_offsets=base)
    places = {}
    for r in found.collect():
        places.setdefault((r.topic, r.partition), []).append((r.offset, r.file_id, -1 if r.line_no is None else r.line_no))
    assert sum(map(len, places.values())) == len(rows)
    for (topic, _), numbered in places.items():
        first = 100 if topic == "live-1" else 0
        assert [n for n, *_ in sorted(numbered)] == list(range(first, first + len(numbered)))
        assert [at for _, *at in sorted(numbered)] == sorted(at for _, *at in numbered)
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "payload" in line]
    assert not any("SortMergeJoin" in line for line in found._jdf.queryExecution().executedPlan().toString().splitlines())


def test_tenant_transform_same_in_batch_and_messages(spark, odd):
    out = jobs.tenant_transform(spark, odd)
    t = Tables(spark, odd)
    files = out.filter(F.col("source") == "file")
    assert files.count() == stored.batch_reviews(t).count() + stored.batch_sensors(t).count()
    review_rows = sorted(json.loads(r["row"]).get("listing_id_id_reviewer_id") for r in
                         files.filter(F.col("tenant").isin("tenant-1", "tenant-3")).collect())
    assert review_rows == sorted(r["listing_id_id_reviewer_id"] for r in stored.batch_reviews(t).collect())
    well_formed = sum(stored.parsed_messages(t, k).filter(~F.col("malformed")).count() for k in ("reviews", "sensors"))
    assert out.filter(F.col("source") == "message").count() == well_formed


def test_stored_messages_are_parsed_once(spark, sf):
    t = Tables(spark, sf)
    for kind in ("reviews", "sensors"):
        plan = stored.batch_topic(t, kind)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1
