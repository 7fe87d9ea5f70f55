"""Compaction: the many small files of a collection become few, and its manifest says so.

The rows are written again as a run of their own. Until the collection's
manifest names that run, readers don't see it; from then on they skip the runs
that it replaces. These stay where they are, so an ingest that starts again still
finds what it has stored.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.plans.store import (COMPACTED, _hadoop, collection_folders, gather_rows, is_current, new_run_id, place_rows,
                                    read_manifest, read_store, runs_of, write_manifest)
from tenantflow.profiles import KIND_STORED


def data_files(spark: SparkSession, collection: str, runs: set[str]) -> int:
    """Number of Parquet files of the given runs."""
    fs, to_path = _hadoop(spark, collection)
    found = 0
    for run_id in runs:
        files = fs.listFiles(to_path(os.path.join(collection, f"run_id={run_id}")), True)
        while files.hasNext():
            found += files.next().getPath().getName().endswith(".parquet")
    return found


def compact(spark: SparkSession, profiles_raw: DataFrame, root: str, mode: str, shards: int = 8) -> dict[str, tuple[int, int]]:
    """Compact the tenants' collections of one mode; returns their numbers of files before and after.

    A collection that consists of a single run is left alone, and so is one
    whose files would not become fewer. All others are written in one pass for
    each kind of record, by the tenants' shard keys as before.
    """
    folders = {t: f for t, f in collection_folders(profiles_raw, root, mode).items() if runs_of(spark, f)}
    manifests = {t: read_manifest(spark, f) for t, f in folders.items()}
    current = {t: {r for r in runs_of(spark, f) if is_current(r, manifests[t])} for t, f in folders.items()}
    before = {t: data_files(spark, f, current[t]) for t, f in folders.items()}
    after = dict(before)
    many = [t for t in folders if len(current[t]) > 1]
    run_id = new_run_id(COMPACTED.rstrip("-"))
    for kind in KIND_STORED if many else ():
        rows = read_store(spark, profiles_raw, root, kind, mode).filter(F.col("tenant").isin(*many))
        for error in place_rows(spark, gather_rows(rows.withColumn("mode", F.lit(mode)), profiles_raw, root, shards), profiles_raw, root, run_id).values():
            raise error
    for tenant in many:
        files = data_files(spark, folders[tenant], {run_id})
        if files < before[tenant]:
            old = manifests[tenant]
            write_manifest(spark, folders[tenant], {"version": old["version"] + 1, "compacted": run_id,
                                                    "replaced": sorted({*old["replaced"], *current[tenant]})})
            after[tenant] = files
    return {t: (before[t], after[t]) for t in folders}


def compact_collections(spark: SparkSession, profiles_raw: DataFrame, root: str) -> DataFrame:
    """Compact all collections below ``root``: ``tenant, mode, rows, files_before, files_after``."""
    files = [(t, mode, *n) for mode in ("batch", "stream") for t, n in compact(spark, profiles_raw, root, mode).items()]
    counts = reduce(DataFrame.unionByName, [read_store(spark, profiles_raw, root, kind, mode).groupBy("tenant").agg(F.count(F.lit(1)).alias("rows"))
                                            .withColumn("mode", F.lit(mode)) for kind in KIND_STORED for mode in ("batch", "stream")])
    return counts.join(spark.createDataFrame(files, "tenant string, mode string, files_before bigint, files_after bigint"), ["tenant", "mode"]) \
        .select("tenant", "mode", "rows", "files_before", "files_after")
