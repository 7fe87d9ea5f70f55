"""Hand-made staging listings, records and messages covering the edge cases.

All rows below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from tenantflow.functions.json import parse_message, well_formed
from tenantflow.operators import admission, messages, records
from tenantflow.profiles import REVIEW_COLUMNS, topic_routes
from tenantflow.sources.csv_files import csv_scan, write_csv_files
from tenantflow.streaming.jobs import periodic_report_stream

REVIEW_HEAD = ",".join(REVIEW_COLUMNS)
SENSOR_HEAD = ("time,readable_time,acceleration,acceleration_x,acceleration_y,acceleration_z,battery,"
               "humidity,pressure,temperature,dev-id")
PROFILE_COLS = ("tenant string, data_kind string, file_format string, file_header boolean, file_size bigint, "
                "file_name_prefix string, header_structure string, data_model_json string, data_file_naming string, "
                "max_messages string, batch_topic string, stream_topic string, batch_database string, "
                "stream_database string, collection string, shard_key string")


def profiles(spark):
    return spark.createDataFrame([
        ("t1", "reviews", "csv", True, 100, "reviews", "listing_id, id, date, reviewer_id, reviewer_name, comments",
         '{"listing_id": "STRING", "id": "STRING"}', "reviews.csv", "3 ", "bt-1", "st-1", "b_l", "s_l", "reviews",
         "listing_id_id_reviewer_id"),
        ("t2", "sensors", "csv", True, 100, "ruuvitag", SENSOR_HEAD.replace(",", ", "),
         '{"time": "STRING"}', "ruuvitag.csv", "1,000", "bt-2", "st-2", "b_w", "s_w", "tags", "time"),
    ], PROFILE_COLS)


def listing(spark):
    t = dt.datetime(2024, 3, 1)
    d = "file:/stage/"
    rows = [
        (1, d + "reviews.csv", t, 50, REVIEW_HEAD),
        (2, d + "reviews_wide.csv", t, 60, REVIEW_HEAD + ",source\r"),
        (3, d + "reviews_cr.csv", t, 60, REVIEW_HEAD + "\r"),
        (4, d + "reviews_bom.csv", t, 60, "﻿" + REVIEW_HEAD),
        (5, d + "reviews_quoted.csv", t, 60, '"listing_id","id","date","reviewer_id","reviewer_name","comments"'),
        (6, d + "reviews_at_cap.csv", t, 100, REVIEW_HEAD),
        (7, d + "reviews_over_cap.csv", t, 101, REVIEW_HEAD),
        (8, d + "reviews.CSV", t, 50, REVIEW_HEAD),
        (9, d + "Reviews.csv", t, 50, REVIEW_HEAD),
        (10, d + "processed/reviews_20240101_000000.csv", t, 50, REVIEW_HEAD),
        (11, d + "reviews_empty.csv", t, 0, None),
        (12, d + "ruuvitag_x.csv", t, 80, SENSOR_HEAD),
        (13, d + "ruuvitag_other.csv", t, 80, REVIEW_HEAD),
        (14, d + "reviews_spaced.csv", t, 60, REVIEW_HEAD.replace(",", ", ")),
    ]
    return spark.createDataFrame(rows, "file_id long, path string, modification_time timestamp, length long, head string")


def test_admission_verdicts(spark):
    got = {r["file_id"]: (r["tenant"], r["accepted"], r["reason"])
           for r in admission.admit_files(listing(spark), profiles(spark)).collect()}
    assert 10 not in got
    assert got[1] == ("t1", True, None)
    assert got[2] == ("t1", True, None)
    assert got[3] == ("t1", True, None)
    assert got[4] == ("t1", False, "header")
    assert got[5] == ("t1", False, "header")
    assert got[6] == ("t1", True, None)
    assert got[7] == ("t1", False, "size")
    assert got[8] == ("t1", False, "extension")
    assert got[9] == (None, False, "no_tenant")
    assert got[11] == ("t1", False, "header")
    assert got[12] == ("t2", True, None)
    assert got[13] == ("t2", False, "header")
    assert got[14] == ("t1", False, "header")


def test_archive_names(spark):
    df = spark.createDataFrame([(1, "file:/s/tagfeed_x.csv.part"), (2, "file:/s/noext"), (3, "file:/s/a.csv")],
                               "file_id long, path string")
    got = {r["file_id"]: r["archived"] for r in admission.archive_names(df, "20240401_120000").collect()}
    assert got == {1: "tagfeed_x.csv_20240401_120000.part", 2: "noext_20240401_120000",
                   3: "a_20240401_120000.csv"}


def review_rows(spark):
    base = ("1", "007", "2020-01-01", "3", "Ann", "Nice, \"quiet\"\r\nstay")
    rows = [
        (1, 1, *base, None),
        (1, 2, *base[:4], "N/A", "x", None),            # token in a discarded-looking column
        (1, 3, *base[:4], "none", " ", None),           # look-alikes are values
        (1, 4, *base[:5], "", None),                    # empty comment
        (1, 5, *base, None),                            # repeated record stays
        (2, 1, *base, "web"),
        (2, 2, *base, "NA"),                            # missing extra column value
        (3, 1, None, "9", "2020-01-01", None, "Bo", "ok", None),
    ]
    return spark.createDataFrame(rows, "file_id long, line_no long, listing_id string, id string, date string, "
                                       "reviewer_id string, reviewer_name string, comments string, extra string")


def test_completeness_and_keys(spark):
    acc = admission.accepted_files(listing(spark), profiles(spark))
    complete = records.complete_records(review_rows(spark), acc, "reviews")
    got = sorted((r["file_id"], r["line_no"]) for r in complete.collect())
    assert got == [(1, 1), (1, 3), (1, 5), (2, 1)]
    stored_rows = records.store_reviews(complete).collect()
    assert {r["listing_id_id_reviewer_id"] for r in stored_rows} == {"1-007-3"}
    keys = {(r["file_id"], r["line_no"]): r["listing_id_id_reviewer_id"]
            for r in records.review_keys(review_rows(spark)).collect()}
    assert keys[(3, 1)] == "9"


def test_null_tokens_exact_match(spark):
    rows = [(1, 1, "N/A", "none", "na", " ", "N / A", "NULL")]
    df = spark.createDataFrame(rows, "file_id long, line_no long, listing_id string, id string, date string, "
                                     "reviewer_id string, reviewer_name string, comments string")
    r = records.null_tokens(df).first()
    assert (r["listing_id"], r["id"], r["date"], r["reviewer_id"], r["reviewer_name"], r["comments"]) == \
        (None, "none", "na", " ", "N / A", None)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = review_rows(spark).filter(F.col("file_id") != 3)
    folder = os.path.join(str(tmp_path), "csv")
    write_csv_files(rows, folder)
    back = {(r["file_id"], r["line_no"]): r for r in csv_scan(spark, folder).collect()}
    for r in rows.collect():
        b = back[(r["file_id"], r["line_no"])]
        for c in REVIEW_COLUMNS:
            assert b[c] == (r[c] if r[c] != "" else None)


def test_message_parsing_cases(spark):
    # Made-up payloads: numbers, other case keys, nulls, cut-off text, arrays, empty and null values.
    vals = [
        b'{"time": 17, "readable_time": "2024-03-01T00:00:00.000001Z", "Dev_ID": "AA", "humidity": 20.5, "x": 1}',
        b'{"dev_id": null, "pressure": "1012.00"}',
        b'{"time": "1"', b'[{"time": "1"}]', b'null', b'', None, '{"dev_id":"\\u00c7"}'.encode(),
    ]
    rows = [("st-2", 0, i, None, v, dt.datetime(2024, 3, 1), 0) for i, v in enumerate(vals)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp, timestampType int")
    parsed = messages.parse_fields(messages.routed_messages(msgs, profiles(spark), "sensors"), "sensors")
    got = {r["offset"]: r for r in messages.json_parse(parsed).collect()}
    assert [got[i]["malformed"] for i in range(8)] == [False, False, True, True, True, True, True, False]
    d0 = got[0]["data"]
    assert d0["time"] == "17" and d0["dev_id"] is None and float(d0["humidity"]) == 20.5
    assert got[1]["data"]["pressure"] == "1012.00" and got[1]["data"]["dev_id"] is None
    assert got[7]["data"]["dev_id"] == "Ç"
    assert all(v is None for v in got[3]["data"].asDict().values())


def test_quota_cut_is_exact(spark):
    rows = [("st-1", i % 3, i // 3, None, b"{}", dt.datetime(2024, 3, 1, 0, i), 0) for i in range(7)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp, timestampType int")
    ranked = messages.quota_ranks(msgs, profiles(spark)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 8))
    assert [r["admitted"] for r in ranked] == [True] * 3 + [False] * 4
    usage = messages.quota_usage(messages.quota_ranks(msgs, profiles(spark)), profiles(spark))
    u = {r["tenant"]: r for r in usage.collect()}
    assert (u["t1"]["quota"], u["t1"]["used"], u["t1"]["over"]) == (3, 3, 4)
    assert u["t1"]["first_over"] == dt.datetime(2024, 3, 1, 0, 3)
    assert (u["t2"]["quota"], u["t2"]["received"], u["t2"]["first_over"]) == (1000, 0, None)


def test_run_logs_of_both_layouts(spark, tmp_path):
    from tenantflow.operators.runlog import run_throughput
    from tenantflow.sources.run_logs import read_run_logs
    # Made-up log files: a batch log with status, a stream log without, a repeated header line.
    (tmp_path / "batch_log_batch-topic-1.csv").write_text(
        "timestamp,sleep,chunk,total,exec Time,status\r\n20240301_101500,0,1,120,0.5,ok\r\n"
        "timestamp,sleep,chunk,total,exec Time,status\r\n20240301_111500,0,1,60,0,failed\r\n")
    (tmp_path / "stream_log_stream-topic-2.csv").write_text(
        "timestamp,sleep,chunk,total,exec\n20240302_000000,1,1,75,1.25\n")
    logs = read_run_logs(spark, str(tmp_path))
    rows = sorted((r["log_name"], r["stamp"], r["total"], r["exec_minutes"], r["status"]) for r in logs.collect())
    assert rows == [("batch_log_batch-topic-1.csv", "20240301_101500", 120, 0.5, "ok"),
                    ("batch_log_batch-topic-1.csv", "20240301_111500", 60, 0.0, "failed"),
                    ("batch_log_batch-topic-1.csv", "timestamp", None, None, "status"),
                    ("stream_log_stream-topic-2.csv", "20240302_000000", 75, 1.25, None)]
    rates = {r["stamp"]: r["rate"] for r in run_throughput(logs).collect()}
    assert rates == {"20240301_101500": 4.0, "20240301_111500": None, "20240302_000000": 1.0}


def test_run_log_csv_layouts_round_trip(spark, tmp_path):
    from tenantflow.sources.run_logs import write_run_log_csv
    lines = spark.createDataFrame(
        [("batch_log_batch-topic-1.csv", "20240301_101500", 0, 1, 120, 0.5, "ok"),
         ("stream_log_stream-topic-2.csv", "20240302_000000", 1, 1, 75, 1.25, "ok")],
        "log_name string, stamp string, sleep int, chunk int, total bigint, exec_minutes double, status string")
    folder = str(tmp_path / "logs")
    write_run_log_csv(lines, folder)
    heads = {}
    for d in os.listdir(folder):
        if not d.startswith("log_name="):
            continue
        for f in os.listdir(os.path.join(folder, d)):
            if f.endswith(".csv"):
                heads[d] = open(os.path.join(folder, d, f)).readline().strip()
    assert heads["log_name=batch_log_batch-topic-1.csv"].endswith("exec Time,status")
    assert heads["log_name=stream_log_stream-topic-2.csv"].endswith("exec,status")
    back = spark.read.option("header", "true").csv(folder).count()
    assert back == 2


def test_periodic_report_other_period(spark):
    # Made-up traffic: three messages, two in the first quarter hour.
    rows = [("st-1", 0, i, None, b"{}", dt.datetime(2024, 3, 1, 0, m), 0) for i, m in enumerate((1, 14, 16))]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp, timestampType int")
    got = sorted((r["window_start"], r["messages"], r["bytes"], r["rate"])
                 for r in messages.periodic_report(msgs, profiles(spark), "15 minutes").collect())
    assert got == [(dt.datetime(2024, 3, 1, 0, 0), 2, 4, 2 / 900), (dt.datetime(2024, 3, 1, 0, 15), 1, 2, 1 / 900)]


def test_threshold_alerts_per_tenant(spark):
    # Made-up stream traffic for one tenant: 3 messages at 00:xx, none at 01:xx, 1 at 02:xx.
    rows = [("st-1", 0, i, None, b"{}", dt.datetime(2024, 3, 1, h, 5 + i), 0) for i, h in enumerate((0, 0, 0, 2))]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp, timestampType int")
    default = sorted((r["window_start"].hour, r["messages"]) for r in
                     messages.threshold_alerts(msgs, profiles(spark)).collect())
    assert default == [(1, 0)]
    limits = spark.createDataFrame([("t1", 2)], "tenant string, min_messages int")
    strict = sorted((r["window_start"].hour, r["messages"]) for r in
                    messages.threshold_alerts(msgs, profiles(spark), thresholds=limits).collect())
    assert strict == [(1, 0), (2, 1)]


def test_only_one_json_object_is_a_message(spark):
    good = ['{"time":"1"}', ' {"time":1, "x":[{"_end":"1"}]}\n', "{}"]
    bad = ['{"time":"1"} tail', '{"time":"1"}{"time":"2"}', '{"time":"1"},{"_end":"1"}', "{'time':'1'}", '{"time":NaN}', '[{"time":"1"}]',
           "null", "1", "", '{"time":"1"', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    parsed = rows.select("text", well_formed(parse_message(F.col("text"), ["time"])).alias("ok")).collect()
    assert [r.text for r in parsed if r.ok] == good


def test_stream_report_counts_a_topic_that_comes_a_day_late(spark, tmp_path):
    folder = tmp_path / "tables"
    profiles(spark).write.parquet(str(folder / "tenant_profiles.parquet"))
    topics = [r.topic for r in topic_routes(profiles(spark)).select("topic").distinct().collect()]
    day, kind = dt.datetime(2024, 3, 2), "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"
    for i, at in enumerate((day, day - dt.timedelta(days=1))):
        batch = spark.createDataFrame([(t, 0, i, None, bytearray(b"{}"), at, 0) for t in topics], kind)
        batch.coalesce(1).write.parquet(str(tmp_path / f"written{i}"))
        next((tmp_path / f"written{i}").glob("part-*.parquet")).rename(folder / f"topic_messages{i}.parquet")
        report = periodic_report_stream(spark, str(folder), root=str(tmp_path / "run"))
        assert report.agg(F.sum("messages")).first()[0] == len(topics) * (i + 1)
