"""Compaction keeps every row, over stops and restarts of the ingest."""

import os

import pytest

from tenantflow.plans import compaction, store

PROFILES = ("tenant string, data_kind string, batch_database string, stream_database string, collection string, shard_key string")
COLUMNS = ["tenant", "file_id", "line_no", "date", "comments"]


@pytest.fixture
def collections(spark, tmp_path):
    """Two tenants whose rows, made up here, came in four runs."""
    root = str(tmp_path)
    profiles = spark.createDataFrame([(f"tenant-{n}", "reviews", f"db{n}", f"live{n}", "rows", "date") for n in (1, 2)], PROFILES)
    for run in range(4):
        add(spark, profiles, root, run)
    return profiles, root


def add(spark, profiles, root, run):
    rows = [(f"tenant-{1 + i % 2}", run, i, f"key-{i}", f"2024-01-{i % 20:02}", None, "same" if i % 5 else None) for i in range(60 if run else 61)]
    schema = "tenant string, file_id bigint, line_no bigint, listing_id_id_reviewer_id string, date string, reviewer_name string, comments string"
    store.append_to_store(spark.createDataFrame(rows, schema), profiles, root, f"run-{run}")


def rows(spark, profiles, root):
    return sorted(map(str, store.read_store(spark, profiles, root, "reviews").select(COLUMNS).collect()))


def test_fewer_files_with_the_same_rows(spark, collections):
    profiles, root = collections
    before = rows(spark, profiles, root)
    found = {r.tenant: r for r in compaction.compact_collections(spark, profiles, root).collect()}
    assert {t: r.rows for t, r in found.items()} == {"tenant-1": 121, "tenant-2": 120}
    assert all(r.files_before == 4 * r.files_after <= 4 * 8 for r in found.values())
    assert rows(spark, profiles, root) == before
    again = compaction.compact_collections(spark, profiles, root).collect()
    assert all(r.files_before == r.files_after == found[r.tenant].files_after for r in again)
    add(spark, profiles, root, 2)  # a run that starts again
    assert rows(spark, profiles, root) == before
    add(spark, profiles, root, 7)
    assert len(rows(spark, profiles, root)) == len(before) + 60
    compaction.compact_collections(spark, profiles, root).collect()
    assert len(rows(spark, profiles, root)) == len(before) + 60
    shards = spark.read.parquet(os.path.join(root, "db1", "rows")).select("date", "shard").distinct()
    assert shards.count() == shards.select("date").distinct().count()


@pytest.mark.parametrize("step", ["place_rows", "write_manifest"])
def test_a_stop_changes_no_row(spark, collections, monkeypatch, step):
    profiles, root = collections
    before, real = rows(spark, profiles, root), getattr(compaction, step)

    def stopping(*args):
        real(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(compaction, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, profiles, root, "batch")
    assert rows(spark, profiles, root) == before
    compaction.compact(spark, profiles, root, "batch")
    assert rows(spark, profiles, root) == before
