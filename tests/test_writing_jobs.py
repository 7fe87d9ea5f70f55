"""Writing jobs: reruns store nothing twice, logs and ledgers are complete."""

import os

import pytest
from pyspark.sql import functions as F

from tenantflow.operators import admission, outcomes
from tenantflow.plans import batch, moves, replay, store, stored
from tenantflow.sources.tables import Tables


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_batch_ingest_rerun_stores_once(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "store")
    first = batch.ingest_staged_files(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    second = batch.ingest_staged_files(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    assert first["run_id"] != second["run_id"]
    cols = ["tenant", "file_id", "line_no", "listing_id_id_reviewer_id", "date", "reviewer_name", "comments"]
    got = store.read_store(spark, t.tenant_profiles, root, "reviews")
    assert _sorted(got, cols) == _sorted(stored.batch_reviews(t), cols)
    scols = ["tenant", "file_id", "line_no", "time", "dev_id"]
    assert _sorted(store.read_store(spark, t.tenant_profiles, root, "sensors"), scols) == \
        _sorted(stored.batch_sensors(t), scols)
    ledger = spark.read.parquet(os.path.join(root, "archive_ledger"))
    assert ledger.count() == stored.accepted(t).count()
    log = spark.read.parquet(os.path.join(root, "run_log"))
    assert log.count() == ledger.count()
    assert log.filter(F.col("status") != "ok").count() == 0
    rows = {r["file_id"]: r["rows"] for r in
            stored.records.rows_per_file(stored.accepted(t), stored.complete_all(t)).collect()}
    assert {r["file_id"]: r["total"] for r in log.collect()} == rows
    assert log.filter(F.col("log_name").startswith("batch_log_batch-topic-")).count() == log.count()
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    every = outcomes.file_outcomes({"reviews": t.review_rows, "sensors": t.sensor_rows},
                                   admission.file_verdicts(t.staged_files, t.tenant_profiles))
    rejected = every.filter("outcome <> 'stored'").withColumnRenamed("outcome", "reason")
    cols = ["tenant", "file_id", "line_no", "reason"]
    assert _sorted(quarantine, cols) == _sorted(rejected, cols)
    assert {r["reason"] for r in quarantine.collect()} == {"file_rejected", "incomplete"}


def test_same_run_replayed_replaces_its_output(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "store")
    rows = stored.batch_sensors(t)
    store.append_to_store(rows, t.tenant_profiles, root, "run-a")
    store.append_to_store(rows, t.tenant_profiles, root, "run-a")
    assert store.read_store(spark, t.tenant_profiles, root, "sensors").count() == rows.count()
    store.append_to_store(rows, t.tenant_profiles, root, "run-b")
    assert store.read_store(spark, t.tenant_profiles, root, "sensors").count() == 2 * rows.count()


def test_shards_are_stable_and_spread(spark, sf):
    t = Tables(spark, sf)
    keyed = stored.batch_stored_keyed(t).withColumn("shard", store.shard_of(F.col("key_value"), 8))
    assert keyed.filter((F.col("shard") < 0) | (F.col("shard") >= 8)).count() == 0
    per_key = keyed.groupBy("tenant", "key_value").agg(F.count_distinct("shard").alias("n"))
    assert per_key.filter(F.col("n") > 1).count() == 0
    sizes = keyed.groupBy("tenant", "shard").count().collect()
    totals = {}
    for r in sizes:
        totals.setdefault(r["tenant"], []).append(r["count"])
    for counts in totals.values():
        if sum(counts) > 800:
            assert max(counts) <= 2 * sum(counts) / 8


def test_feed_resumes_without_republishing(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "feed")
    batch.feed_stream_topics(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    topics = spark.read.parquet(os.path.join(root, "topics"))
    n = topics.count()
    assert n == stored.complete_all(t).count()
    batch.feed_stream_topics(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    again = spark.read.parquet(os.path.join(root, "topics"))
    assert again.count() == n
    per = again.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("hi"))
    assert per.filter(F.col("hi") != F.col("n") - 1).count() == 0


def test_only_the_listed_version_moves(spark, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    # Made-up staged files for the test.
    for name in ("a", "b", "c"):
        (staging / f"{name}.csv").write_text(name)
    listing = spark.read.format("binaryFile").load(str(staging))
    target = F.concat(F.lit(f"file:{staging}/processed/"), F.substring_index("path", "/", -1))
    ledger = listing.select(F.col("path").alias("source"), target.alias("destination"), "length", F.col("modificationTime").alias("modification_time")).collect()
    (staging / "b.csv").write_text("uploaded again")
    (staging / "processed").mkdir()
    (staging / "processed" / "c.csv").write_text("older")
    left = moves.move_files(spark.createDataFrame(ledger)).collect()
    assert [r.source.rsplit("/", 1)[1] for r in left] == ["c.csv"]
    assert sorted(p.name for p in staging.glob("*.csv")) == ["b.csv", "c.csv"]
    assert {p.name: p.read_text() for p in (staging / "processed").glob("*.csv")} == {"a.csv": "a", "c.csv": "older"}


def test_moves_ask_only_for_files_that_lie_there(spark, tmp_path, monkeypatch):
    # Made-up staged files for the test.
    names = ["here.csv", "_hidden.csv", *[f"gone_{i}.csv" for i in range(40)]]
    for name in names[:2]:
        (tmp_path / name).write_text(name)
    at = lambda name: (tmp_path / name).stat().st_mtime_ns // 1_000_000 if (tmp_path / name).exists() else 0
    ledger = spark.createDataFrame([(f"file://{tmp_path}/{n}", f"file:{tmp_path}/processed/{n}", len(n), at(n)) for n in names],
                                   "source string, destination string, length bigint, at bigint") \
        .withColumn("modification_time", F.timestamp_millis("at"))
    asked, real = [], moves._hadoop
    monkeypatch.setattr(moves, "_hadoop", lambda spark, path: asked.append(path) or real(spark, path))
    assert moves.move_files(ledger).isEmpty()
    assert sorted(p.name for p in (tmp_path / "processed").glob("*.csv")) == ["_hidden.csv", "here.csv"]
    assert len(asked) == 3  # the folder and two files


def test_stored_records_stay_out_of_the_quarantine(spark, odd, tmp_path):
    t, root = Tables(spark, odd), str(tmp_path)
    for profiles in (t.tenant_profiles, t.tenant_profiles.withColumn("file_size", F.lit(1).cast("bigint"))):
        batch.ingest_staged_files(spark, t.staged_files, profiles, t.review_rows, t.sensor_rows, root)
    cols = ["file_id", "line_no"]
    rows = store.read_store(spark, t.tenant_profiles, root, "reviews").select(cols)
    assert rows.join(spark.read.parquet(os.path.join(root, "quarantine")), cols).isEmpty()


def test_ingest_from_a_real_staging_folder(spark, sf, tmp_path):
    staging = tmp_path / "staging"
    (staging / "processed").mkdir(parents=True)
    head = "listing_id,id,date,reviewer_id,reviewer_name,comments"
    # Made-up staged files for the test.
    (staging / "reviews_a.csv").write_text(
        head + '\n1,007,2020-01-01,3,Al,"multi\nline, ""quoted"""\n4,5,2020-01-02,6,Bo,NA\n1,007,2020-01-01,3,Al,x\n')
    (staging / "reviews_b.csv").write_bytes((head + ",source\r\n7,8,2020-01-03,9,Cy,fine,web\r\n"
                                             "7,8,2020-01-03,9,Cy,fine,N/A\r\n").encode())
    (staging / "reviews_c.txt").write_text(head + "\n1,2,2020-01-01,3,Al,ok\n")
    (staging / "guestnotes_q.csv").write_text('"listing_id","id"\n1,2\n')
    (staging / "processed" / "reviews_old_20240101_000000.csv").write_text(head + "\n1,2,2020-01-01,3,Al,ok\n")
    prof = Tables(spark, sf).tenant_profiles
    root = str(tmp_path / "store")
    batch.ingest_staging_folder(spark, str(staging), prof, root)
    batch.ingest_staging_folder(spark, str(staging), prof, root)
    got = store.read_store(spark, prof, root, "reviews").collect()
    rows = sorted((r["listing_id_id_reviewer_id"], r["comments"]) for r in got)
    assert rows == [("1-007-3", 'multi\nline, "quoted"'), ("1-007-3", "x"), ("7-8-9", "fine")]
    ledger = spark.read.parquet(os.path.join(root, "archive_ledger"))
    assert sorted(r["destination"].rsplit("/", 1)[1].split("_")[1] for r in ledger.collect()) == ["a", "b"]
    assert len(list((staging / "processed").iterdir())) == 3
    assert sorted(p.name for p in staging.glob("*.*")) == ["guestnotes_q.csv", "reviews_c.txt"]


def test_batch_topics_read_only_new_offsets(spark, sf, tmp_path):
    t = Tables(spark, sf)
    msgs = t.topic_messages
    cut = F.col("offset") < 200
    root = str(tmp_path / "topics")
    batch.ingest_batch_topics(spark, msgs.filter(cut), t.tenant_profiles, root)
    batch.ingest_batch_topics(spark, msgs, t.tenant_profiles, root)
    batch.ingest_batch_topics(spark, msgs, t.tenant_profiles, root)
    cols = ["tenant", "topic", "partition", "offset", "listing_id_id_reviewer_id", "date", "reviewer_name", "comments"]
    prof = t.tenant_profiles
    got = None
    for r in prof.filter(F.col("data_kind") == "reviews").select("batch_database", "collection").distinct().collect():
        part = spark.read.parquet(os.path.join(root, r["batch_database"], r["collection"])).select(*cols)
        got = part if got is None else got.unionByName(part)
    assert _sorted(got, cols) == _sorted(stored.batch_topic(t, "reviews"), cols)
    offsets = {(r["topic"], r["partition"]): r["next_offset"] for r in batch.read_offsets(spark, root).collect()}
    expect = {(r["topic"], r["partition"]): r["n"] for r in msgs.filter(F.col("topic").startswith("batch-"))
              .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("n")).collect()}
    assert offsets == expect
    assert '"batch-topic-1"' in batch.kafka_starting_offsets(batch.read_offsets(spark, root))


def test_feed_from_a_real_staging_folder(spark, sf, tmp_path):
    import json
    staging = tmp_path / "staging"
    staging.mkdir()
    head = ("time,readable_time,acceleration,acceleration_x,acceleration_y,acceleration_z,battery,"
            "humidity,pressure,temperature,dev-id")
    # Made-up sensor readings for the test; the second record misses its battery value.
    (staging / "ruuvitag_1.csv").write_text(
        head + "\n1709251200000,2024-03-01T00:00:00.000000Z,1003.5,-80,320,950,3001,20,1012.01,29.05,AA:BB:CC:DD:EE:01\n"
        "1709251205000,2024-03-01T00:00:05.000000Z,1003.6,-81,321,951,NA,20,1012.02,29.05,AA:BB:CC:DD:EE:01\n")
    prof = Tables(spark, sf).tenant_profiles
    root = str(tmp_path / "feed")
    batch.feed_staging_folder(spark, str(staging), prof, root)
    batch.feed_staging_folder(spark, str(staging), prof, root)
    topics = spark.read.parquet(os.path.join(root, "topics")).collect()
    assert len(topics) == 1
    msg = topics[0]
    assert msg["topic"] == "stream-topic-2" and msg["offset"] == 0 and msg["key"] is None
    payload = json.loads(bytes(msg["value"]).decode("utf-8"))
    assert payload["dev_id"] == "AA:BB:CC:DD:EE:01" and payload["battery"] == "3001" and "dev-id" not in payload
    lines = spark.read.parquet(os.path.join(root, "run_log")).collect()
    assert [(r["log_name"], r["total"]) for r in lines] == [("stream_log_stream-topic-2.csv", 1)]


def test_listing_gives_the_head_of_files_of_any_size(spark, tmp_path):
    from tenantflow.sources.staging import list_staged_files
    staging = tmp_path / "staging"
    staging.mkdir()
    # Made-up files: one small, one above the head bound.
    (staging / "reviews_small.csv").write_text("listing_id,id\n1,2\n")
    (staging / "reviews_big.csv").write_text("listing_id,id\n" + "x" * 5000 + "\n")
    rows = {r["path"].rsplit("/", 1)[1]: r for r in list_staged_files(spark, str(staging), 1000).collect()}
    assert rows["reviews_small.csv"]["head"] == "listing_id,id"
    assert rows["reviews_big.csv"]["head"] == "listing_id,id" and rows["reviews_big.csv"]["length"] > 1000
    assert rows == {r["path"].rsplit("/", 1)[1]: r for r in list_staged_files(spark, str(staging)).collect()}


def test_quality_tables_keep_only_admitted(spark, odd, tmp_path):
    from tenantflow import jobs
    t = Tables(spark, odd)
    root = str(tmp_path / "quality")
    for _ in range(2):
        batch.write_quality_tables(spark, stored.complete_reviews(t), stored.batch_sensors(t), root, "run-1")
    flags = spark.read.parquet(os.path.join(root, "quality_flags"))
    expect = jobs.quality_flags(spark, odd)
    assert flags.count() == expect.count()
    admitted = expect.filter("admitted")
    checked = spark.read.parquet(os.path.join(root, "quality_checked", "reviews")).count() + \
        spark.read.parquet(os.path.join(root, "quality_checked", "sensors")).count()
    assert checked == admitted.count()
    assert spark.read.parquet(os.path.join(root, "quality_checked", "reviews")).filter(F.col("score") < 1).count() == 0


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, module, name, call):
    """Let the given call of ``module.name`` do its work and then stop the job."""
    real, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        result = real(*args, **kwargs)
        calls.append(name)
        if len(calls) == call:
            raise Stopped(name)
        return result

    monkeypatch.setattr(module, name, stopping)


# After the input is committed, the first rows are stored, the quarantine is written and the ledger is written.
STOPS = [("write_run", 1), ("store_rows", 1), ("write_quarantine", 1), ("write_run", 3)]


@pytest.mark.parametrize("name, call", STOPS)
def test_stopped_ingest_goes_on_with_new_files(spark, odd, tmp_path, monkeypatch, name, call):
    t = Tables(spark, odd)
    root = str(tmp_path / "store")
    early = F.col("file_id") % 2 == 0
    run = lambda files: batch.ingest_staged_files(spark, files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    with monkeypatch.context() as patch:
        _stop_at(patch, batch, name, call)
        with pytest.raises(Stopped):
            run(t.staged_files.filter(early))
    run(t.staged_files)
    cols = ["tenant", "file_id", "line_no"]
    for kind, expect in (("reviews", stored.batch_reviews(t)), ("sensors", stored.batch_sensors(t))):
        assert _sorted(store.read_store(spark, t.tenant_profiles, root, kind), cols) == _sorted(expect, cols)
    log = spark.read.parquet(os.path.join(root, "run_log")).filter("status = 'ok'")
    assert _sorted(log, ["file_id"]) == _sorted(stored.accepted(t), ["file_id"])
    every = outcomes.file_outcomes({"reviews": t.review_rows, "sensors": t.sensor_rows},
                                   admission.file_verdicts(t.staged_files, t.tenant_profiles))
    assert _sorted(spark.read.parquet(os.path.join(root, "quarantine")), cols) == \
        _sorted(every.filter("outcome <> 'stored'"), cols)


@pytest.mark.parametrize("name, call", [("write_run", 1), ("store_rows", 1), ("write_quarantine", 1)])
def test_stopped_topic_ingest_goes_on_with_new_messages(spark, sf, tmp_path, monkeypatch, name, call):
    t = Tables(spark, sf)
    root = str(tmp_path / "topics")
    with monkeypatch.context() as patch:
        _stop_at(patch, batch, name, call)
        with pytest.raises(Stopped):
            batch.ingest_batch_topics(spark, t.topic_messages.filter("offset < 100"), t.tenant_profiles, root)
    batch.ingest_batch_topics(spark, t.topic_messages, t.tenant_profiles, root)
    cols = ["tenant", "topic", "partition", "offset"]
    for kind in ("reviews", "sensors"):
        assert _sorted(store.read_store(spark, t.tenant_profiles, root, kind), cols) == _sorted(stored.batch_topic(t, kind), cols)


def test_stopped_feed_publishes_once(spark, odd, tmp_path, monkeypatch):
    t = Tables(spark, odd)
    root = str(tmp_path / "feed")
    run = lambda files: batch.feed_stream_topics(spark, files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    with monkeypatch.context() as patch:
        _stop_at(patch, batch, "write_topic", 1)
        with pytest.raises(Stopped):
            run(t.staged_files.filter("file_id % 2 = 0"))
    run(t.staged_files)
    topics = spark.read.parquet(os.path.join(root, "topics"))
    assert topics.count() == stored.complete_all(t).count()
    per = topics.groupBy("topic", "partition").agg(F.count_distinct("offset").alias("n"), F.count(F.lit(1)).alias("all"),
                                                   F.max("offset").alias("hi"))
    assert per.filter("n <> all OR hi <> n - 1").count() == 0


def test_files_topics_and_batches_share_a_collection(spark, sf, tmp_path):
    t = Tables(spark, sf)
    root = str(tmp_path / "store")
    batch.ingest_staged_files(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    batch.ingest_batch_topics(spark, t.topic_messages, t.tenant_profiles, root)
    store.append_to_store(stored.batch_sensors(t), t.tenant_profiles, root, "again")
    sensors = stored.batch_sensors(t).count()
    assert store.read_store(spark, t.tenant_profiles, root, "sensors").count() == \
        2 * sensors + stored.batch_topic(t, "sensors").count()
    for r in t.tenant_profiles.collect():
        collection = os.path.join(root, r["batch_database"], r["collection"])
        assert {x["tenant"] for x in spark.read.parquet(collection).select("tenant").distinct().collect()} == {r["tenant"]}
        for folder, _, names in os.walk(collection):
            assert len([n for n in names if n.endswith(".parquet")]) <= 1, folder


def test_several_trailing_columns(spark, sf, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    # Made-up staged file for the test; the second record misses a trailing value.
    (staging / "reviews_x.csv").write_text(
        "listing_id,id,date,reviewer_id,reviewer_name,comments,source,id\n1,2,2020-01-01,3,Al,ok,web,5\n4,5,2020-01-01,6,Bo,ok,web,\n")
    prof = Tables(spark, sf).tenant_profiles
    root = str(tmp_path / "store")
    batch.ingest_staging_folder(spark, str(staging), prof, root)
    rows = store.read_store(spark, prof, root, "reviews").collect()
    assert [r["listing_id_id_reviewer_id"] for r in rows] == ["1-2-3"]
    assert [r["reason"] for r in spark.read.parquet(os.path.join(root, "quarantine")).collect()] == ["incomplete"]


def test_replay_stores_relaxed_records_once(spark, odd, tmp_path, monkeypatch):
    t = Tables(spark, odd)
    root = str(tmp_path / "store")
    rows_of = {"reviews": t.review_rows, "sensors": t.sensor_rows}
    batch.ingest_staged_files(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    cols = ["tenant", "file_id", "line_no"]

    def expected(required):
        more = replay.quarantine_replay(rows_of, stored.accepted(t), t.tenant_profiles, required)
        return _sorted(stored.batch_reviews(t).select(cols).union(stored.batch_sensors(t).select(cols)).union(more.select(cols)), cols)

    def found():
        return _sorted(store.read_store(spark, t.tenant_profiles, root, "reviews").select(cols)
                       .union(store.read_store(spark, t.tenant_profiles, root, "sensors").select(cols)), cols)

    # Stopped after its rows are stored, before the log and the end of the run.
    with monkeypatch.context() as m:
        m.setattr(replay, "write_log", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.replay_quarantine(spark, rows_of, t.tenant_profiles, root)
    replay.replay_quarantine(spark, rows_of, t.tenant_profiles, root)
    assert found() == expected(None)
    relaxed = {"tenant-1": ["id"], "tenant-2": []}
    for _ in range(2):
        replay.replay_quarantine(spark, rows_of, t.tenant_profiles, root, relaxed)
    assert found() == expected(relaxed)
    assert len(expected(relaxed)) > len(expected(None)) > stored.complete_all(t).count()


def test_one_scan_reads_files_of_every_header(spark, tmp_path):
    from tenantflow.sources.staging import list_staged_files, read_staged_records
    # Made-up uploads: columns in another order, extra and repeated ones, odd file names, a line break in a field.
    texts = {"a b+c%20.csv": "reviewer_id,id,listing_id\r\n3,2,1\r\n6,5\r\n", "wide.csv": "id,x,id,y\n1,2,3,4\n5,NA,6,7\n",
             "break.csv": 'id,comments\n1,"two\nlines, and ""more"""\n2,\n', "other.csv": "id\n9\n", "large.csv": "id\n" + "8\n" * 99, "empty.csv": "id\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    name = F.substring_index("path", "/", -1)
    files = list_staged_files(spark, str(tmp_path), 50).withColumn("name", name).withColumn("kind", F.lit("reviews"))
    found = read_staged_records(spark, str(tmp_path), files.where(~name.isin("other.csv", "large.csv")), "reviews").join(files, "file_id")
    rows = {(r["name"], r["line_no"]): tuple(r[c] for c in ("listing_id", "id", "reviewer_id", "comments", "extra")) for r in found.collect()}
    assert rows == {("a b+c%20.csv", 1): ("1", "2", "3", None, None), ("a b+c%20.csv", 2): (None, "5", "6", None, None),
                    ("wide.csv", 1): (None, "1", None, None, "2"), ("wide.csv", 2): (None, "5", None, None, None),
                    ("break.csv", 1): (None, "1", None, 'two\nlines, and "more"', None), ("break.csv", 2): (None, "2", None, None, None)}
    assert files.where("name = 'large.csv'").first()["head"] == "id"
    assert read_staged_records(spark, str(tmp_path), files.limit(0), "reviews").collect() == []
