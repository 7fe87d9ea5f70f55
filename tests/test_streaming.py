"""Streaming jobs over several micro-batches, with restarts and a replayed batch.

The topic log is split into files in timestamp order, so each file is one
micro-batch and arrival order across batches equals timestamp order; the
stored result must then equal the bounded computation over all messages.
"""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tenantflow.plans import stored
from tenantflow.streaming import jobs as stream_jobs
from tenantflow.sources.tables import read_table

POS = ["topic", "partition", "offset"]


def _split_topic(src, dst, parts):
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(src, "tenant_profiles.parquet"), dst)
    table = pq.read_table(os.path.join(src, "topic_messages.parquet"))
    table = table.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    size = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(dst, f"topic_messages_{i}.parquet")
        names.append(name)
        pq.write_table(table.slice(i * size, size), name + ".tmp")
    return names


def _publish(names, upto):
    for name in names[:upto]:
        if not os.path.exists(name):
            os.rename(name + ".tmp", name)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_microbatch_sink_and_topic_replica_resume(spark, odd, tmp_path):
    folder = str(tmp_path / "topics")
    names = _split_topic(odd, folder, 3)
    root = str(tmp_path / "sink")
    _publish(names, 1)
    stream_jobs.microbatch_sink(spark, folder, root=root)
    _publish(names, 3)
    got = stream_jobs.microbatch_sink(spark, folder, root=root)
    src = spark.read.parquet(*names)
    assert _rows(got, POS) == _rows(src, POS)
    assert got.select("batch_id").distinct().count() >= 2
    rep = stream_jobs.topic_scan_stream(spark, folder, "stream-topic-2", root=str(tmp_path / "rep"))
    assert _rows(rep, POS) == _rows(src.filter(F.col("topic") == "stream-topic-2"), POS)


def test_staging_discovery_new_versions(spark, odd, tmp_path):
    folder = str(tmp_path / "listing")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(odd, "staged_files.parquet"))
    pq.write_table(table, os.path.join(folder, "staged_files_0.parquet"))
    root = str(tmp_path / "disc")
    first = stream_jobs.staging_discovery(spark, folder, root=root)
    n = first.count()
    again = stream_jobs.staging_discovery(spark, folder, root=root)
    assert again.count() == n
    # A later upload replaces one file: same path, new time and length, new listing id.
    df = table.to_pandas()
    row = df[~df.path.str.contains("/processed/")].iloc[[0]].copy()
    row["file_id"] = 99_000_000
    row["length"] = row["length"] + 10
    row["modification_time"] = row["modification_time"] + __import__("pandas").Timedelta(days=1)
    import pyarrow as pa
    pq.write_table(pa.Table.from_pandas(row, schema=table.schema, preserve_index=False),
                   os.path.join(folder, "staged_files_1.parquet"))
    third = stream_jobs.staging_discovery(spark, folder, root=root).collect()
    assert len(third) == n + 1
    new = [r for r in third if r["file_id"] == 99_000_000][0]
    assert new["seq"] == n + 1
    assert sorted(r["seq"] for r in third) == list(range(1, n + 2))


def test_discover_real_staging_folder(spark, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    root = str(tmp_path / "disc")
    # Made-up staged files for the test.
    (staging / "reviews_1.csv").write_text("listing_id,id\n1,2\n")
    (staging / "ruuvitag_1.csv").write_text("time,readable_time\n1,2\n")
    first = stream_jobs.discover_staging_folder(spark, str(staging), root)
    assert sorted(r["seq"] for r in first.collect()) == [1, 2]
    (staging / "reviews_2.csv").write_text("listing_id,id\n3,4\n")
    second = stream_jobs.discover_staging_folder(spark, str(staging), root).collect()
    assert sorted(r["seq"] for r in second) == [1, 2, 3]
    assert [r["path"].rsplit("/", 1)[1] for r in second if r["seq"] == 3] == ["reviews_2.csv"]
    (staging / "processed").mkdir()
    (staging / "processed" / "old.csv").write_text("listing_id,id\n")
    (staging / "reviews_1.csv").write_text("listing_id,id\n1,2\n5,6\n")   # the same path again, corrected
    for _ in range(2):
        third = stream_jobs.discover_staging_folder(spark, str(staging), root).collect()
        assert sorted((r["seq"], r["path"].rsplit("/", 1)[1]) for r in third)[2:] == [(3, "reviews_2.csv"), (4, "reviews_1.csv")]
