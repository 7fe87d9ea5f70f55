"""One ingest for files and topics: same rows as the single jobs, restarts, failing tenants, moved files."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tenantflow import jobs
from tenantflow.operators import runlog
from tenantflow.plans import platform, store, stored
from tenantflow.sources.tables import Tables

POSITION = ["tenant", "file_id", "line_no", "topic", "partition", "offset"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def positions(df):
    return sorted(map(str, df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in POSITION]).collect()))


def found(spark, t, root, kind, mode):
    return positions(store.read_store(spark, t.tenant_profiles, root, kind, mode))


def expected(t, kind, mode):
    if mode == "stream":
        return positions(stored.stream_stored(t, kind))
    files = stored.batch_reviews(t) if kind == "reviews" else stored.batch_sensors(t)
    return sorted(positions(files) + positions(stored.batch_topic(t, kind)))


def assert_all_stored(spark, t, folder, root):
    for kind in ("reviews", "sensors"):
        for mode in platform.MODES:
            assert found(spark, t, root, kind, mode) == expected(t, kind, mode), (kind, mode)
    columns = ["source", *POSITION, "reason"]
    lost = lambda df: sorted(map(str, df.select(columns).collect()))
    assert lost(spark.read.parquet(os.path.join(root, "quarantine"))) == lost(jobs.reject_quarantine(spark, folder))


def records_of_files(t):
    """Records of each accepted file, complete or not."""
    rows = t.review_rows.select("file_id").unionByName(t.sensor_rows.select("file_id")).groupBy("file_id").agg(F.count("*").alias("n"))
    return stored.accepted(t).select("tenant", "file_id").join(rows, "file_id", "left").fillna(0, "n")


def test_stores_what_the_single_jobs_store(spark, odd, tmp_path):
    t, root = Tables(spark, odd), str(tmp_path)
    for _ in range(2):
        assert platform.ingest_platform(platform.Waiting.in_tables(t), t.tenant_profiles, root) == {}
        assert_all_stored(spark, t, odd, root)
    log = platform.run_lines(spark, root)
    files = {r.file_id: (r.read, r.total) for r in log.filter("file_id IS NOT NULL").collect()}
    rows = {r.file_id: r.rows for r in jobs.rows_per_file(spark, odd).collect()}
    assert {f: read for f, (read, _) in files.items()} == {r.file_id: r.n for r in records_of_files(t).collect()}
    assert {f: total for f, (_, total) in files.items()} == rows and log.filter("status <> 'ok'").isEmpty()
    topics = {r.source: (r.read, r.bytes) for r in log.filter("file_id IS NULL").collect()}
    sizes = {r.topic: (r.messages, r.bytes or 0) for r in jobs.message_size_stats(spark, odd).collect()}
    assert topics == {k: v for k, v in sizes.items() if k != "stream-topic-9"}
    stats = {(r.tenant, r.mode): r.runs for r in runlog.tenant_log_stats(runlog.normalize_runs(log, t.tenant_profiles)).collect()}
    assert stats[None, None] == log.count() and stats["tenant-1", "stream"] == 1


def test_quota_goes_on_over_runs(spark, small, tmp_path):
    t, root = Tables(spark, small), str(tmp_path)
    order = {r.topic: r.at for r in t.topic_messages.groupBy("topic").agg(F.median(F.unix_micros("timestamp")).alias("at")).collect()}
    half = F.unix_micros("timestamp") < F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("topic")]
    # Offsets don't follow time here, so each half gets partitions of its own.
    split = t.topic_messages.withColumn("partition", F.when(half, F.col("partition")).otherwise(F.col("partition") + 100))
    few = t.tenant_profiles.withColumn("max_messages", F.lit("0,060 "))
    waiting = platform.Waiting(t.staged_files.limit(0), {"reviews": t.review_rows, "sensors": t.sensor_rows}, split.filter("partition < 100"))
    platform.ingest_platform(waiting, few, root)
    waiting.messages = split
    platform.ingest_platform(waiting, few, root)
    t.memo.clear()
    t.__dict__.update(topic_messages=split, tenant_profiles=few)
    for kind in ("reviews", "sensors"):
        assert found(spark, t, root, kind, "stream") == expected(t, kind, "stream")


def test_a_failing_tenant_holds_up_no_other(spark, small, tmp_path):
    t, root = Tables(spark, small), str(tmp_path)
    blocked = tmp_path / t.tenant_profiles.filter("tenant = 'tenant-1'").first().batch_database
    blocked.write_text("no folder")
    waiting = platform.Waiting.in_tables(t)
    assert set(platform.ingest_platform(waiting, t.tenant_profiles, root)) == {"tenant-1"}
    log = platform.run_lines(spark, root)
    unread = log.filter("status = 'failed'").collect()
    assert {r.tenant for r in unread} == {"tenant-1"} and {r.total for r in unread} == {0}
    assert {r.file_id: r.read for r in unread if r.file_id} == {r.file_id: r.n for r in records_of_files(t).filter("tenant = 'tenant-1'").collect()}
    others = log.filter("status = 'ok'").select("tenant", "stamp", "source").collect()
    assert {r.tenant for r in others} == {"tenant-2", "tenant-3", "tenant-4"}
    blocked.rename(tmp_path / "aside")
    assert platform.ingest_platform(waiting, t.tenant_profiles, root) == {}
    assert_all_stored(spark, t, small, root)
    log = platform.run_lines(spark, root).filter("status = 'ok'")
    assert sorted(log.filter("tenant <> 'tenant-1'").select("tenant", "stamp", "source").collect()) == sorted(others)




@pytest.mark.parametrize("step", ["commit_waiting", "place_rows", "write_quarantine"])
def test_a_stopped_run_goes_on(spark, small, tmp_path, monkeypatch, step):
    t, root = Tables(spark, small), str(tmp_path)
    waiting = platform.Waiting.in_tables(t)
    real = getattr(platform, step)

    def stopping(*args):
        real(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(platform, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            platform.ingest_platform(platform.Waiting(t.staged_files.filter("file_id % 2 = 0"), waiting.rows, waiting.messages.filter("offset < 50")), t.tenant_profiles, root)
    platform.ingest_platform(waiting, t.tenant_profiles, root)
    log = platform.run_lines(spark, root).filter("file_id IS NOT NULL")
    assert log.count() == log.select("file_id").distinct().count() == stored.accepted(t).count()
    assert found(spark, t, root, "reviews", "batch") == expected(t, "reviews", "batch")


def test_taking_messages_moves_none_of_them(spark, small, tmp_path, monkeypatch):
    t, written = Tables(spark, small), []
    monkeypatch.setattr(platform, "write_run", lambda df, *_: written.append(df))
    platform.commit_waiting(platform.Waiting.in_tables(t), t.tenant_profiles, str(tmp_path))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[topic#\d+, partition#\d+\]", plan) and not re.search(r"SortMergeJoin \[topic#\d+, partition#\d+\]", plan)


def scans_of_messages(df):
    return sum("Relation [" in line and "timestampType#" in line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines())


def test_the_quarantine_reads_messages_once(spark, small, tmp_path, monkeypatch):
    t, written, real = Tables(spark, small), [], platform.write_quarantine
    monkeypatch.setattr(platform, "write_quarantine", lambda df, *rest: (written.append(df), real(df, *rest)))
    platform.ingest_platform(platform.Waiting.in_tables(t), t.tenant_profiles, str(tmp_path))
    assert [scans_of_messages(df) for df in written] == [1]


def test_the_run_log_reads_no_input_again(spark, small, tmp_path, monkeypatch):
    t, written, real = Tables(spark, small), {}, platform.write_run
    monkeypatch.setattr(platform, "write_run", lambda df, path, *rest: (written.setdefault(os.path.basename(path), df), real(df, path, *rest)))
    platform.ingest_platform(platform.Waiting.in_tables(t), t.tenant_profiles, str(tmp_path))
    assert not re.search(r"(review|sensor)_rows|topic_messages", "".join(written["run_log"].inputFiles()))


def test_both_modes_are_stored_in_one_write_for_each_kind(spark, small, tmp_path, monkeypatch):
    t, written, real = Tables(spark, small), [], platform.gather_rows
    monkeypatch.setattr(platform, "gather_rows", lambda df, *rest: (written.append(df), real(df, *rest))[1])
    platform.ingest_platform(platform.Waiting.in_tables(t), t.tenant_profiles, str(tmp_path))
    assert [scans_of_messages(df) for df in written] == [1, 1]


def test_ingested_files_leave_the_staging_folder(spark, sf, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    head = "listing_id,id,date,reviewer_id,reviewer_name,comments\n"
    # Made-up staged files for the test.
    (staging / "reviews_a.csv").write_text(head + "1,2,2020-01-01,3,Al,ok\n")
    (staging / "reviews_b.csv").write_text("id\n1\n")
    t, root = Tables(spark, sf), str(tmp_path / "store")
    run = lambda: platform.ingest_platform(platform.Waiting.in_folder(str(staging), t.tenant_profiles, t.topic_messages.limit(0)), t.tenant_profiles, root)
    run()
    assert [p.name for p in staging.glob("*.csv")] == ["reviews_b.csv"]
    # The same name with other content is a file of its own.
    (staging / "reviews_a.csv").write_text(head + "1,2,2020-01-01,3,Al,better\n")
    run()
    assert [p.name for p in staging.glob("*.csv")] == ["reviews_b.csv"]
    rows = store.read_store(spark, t.tenant_profiles, root, "reviews").collect()
    assert sorted(r.comments for r in rows) == ["better", "ok"]


def test_tenants_of_one_kind_reshape_their_rows_differently(spark, small, tmp_path):
    t, root = Tables(spark, small), str(tmp_path)
    kinds = {}
    for r in t.tenant_profiles.orderBy("tenant").collect():
        kinds.setdefault(r.data_kind, []).append(r.tenant)
    one, other = kinds["sensors"]
    own = {one: lambda kind, c: {"dev_id": F.lower(c["dev_id"])} if kind == "sensors" else {},
           other: lambda kind, c: {"humidity": F.lit("hidden"), "dev_id": F.upper(c["dev_id"])} if kind == "sensors" else {}}
    assert platform.ingest_platform(platform.Waiting.in_tables(t), t.tenant_profiles, root, own=own) == {}
    for mode in platform.MODES:
        rows = store.read_store(spark, t.tenant_profiles, root, "sensors", mode).collect()
        assert {r.tenant for r in rows} == {one, other}
        assert all((r.humidity == "hidden") == (r.tenant == other) for r in rows)
        assert all(r.dev_id in (None, r.dev_id and (r.dev_id.lower() if r.tenant == one else r.dev_id.upper())) for r in rows)
    with pytest.raises(ValueError):
        platform.tenant_transform(t.sensor_rows, "sensors", own={one: lambda kind, c: {"speed": F.lit(1)}})
