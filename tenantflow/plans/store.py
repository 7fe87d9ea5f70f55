"""Tables that runs append to: tenant collections, quarantine, logs and ledgers.

A run first commits what it takes as input, under its ``run_id``, and its end
last. One that stops in between is finished under its own id, with the same
input, before new input is taken. Rows from files, from topics and from appended
batches lie in the same layout, ``<root>/<database>/<collection>`` by run,
tenant and shard.
"""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.profiles import KIND_STORED
from tenantflow.streaming.sinks import read_table_or_empty

#: Where a record or message comes from; the other kind's columns are null.
POSITION = {"file_id": "bigint", "line_no": "bigint", "topic": "string", "partition": "int", "offset": "bigint"}


def shard_of(key: Column, n: int) -> Column:
    """Shard in [0, n) from a 64-bit hash of the key text (null as '')."""
    return F.pmod(F.xxhash64(F.coalesce(key, F.lit(""))), F.lit(n)).cast("int")


def write_run(df: DataFrame, path: str, run_id: str | Column, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``df`` as run ``run_id`` of the table at ``path`` (replaces an earlier attempt).

    A column as ``run_id`` writes several runs at once.
    """
    df.withColumn("run_id", run_id if isinstance(run_id, Column) else F.lit(run_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", *partition_cols).parquet(path)


def new_run_id(job: str) -> str:
    return f"{job}-{uuid.uuid4().hex}"


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` and the constructor of its paths."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def runs_of(spark: SparkSession, path: str) -> set[str]:
    """Ids of the runs in the table at ``path``, from the names of its folders."""
    fs, to_path = _hadoop(spark, path)
    if not fs.exists(to_path(path)):
        return set()
    names = [f.getPath().getName() for f in fs.listStatus(to_path(path))]
    return {unquote(n.removeprefix("run_id=")) for n in names if n.startswith("run_id=")}


def unfinished_runs(spark: SparkSession, taken: str, done: str) -> list[str]:
    """Runs whose input is committed in ``taken`` but whose end is not in ``done``."""
    return sorted(runs_of(spark, taken) - runs_of(spark, done))


def gather_rows(rows: DataFrame, profiles_raw: DataFrame, root: str, shards: int = 8) -> str:
    """Write ``rows`` (with their tenant and mode) to a new folder below ``root``, by mode, tenant and shard; returns it.

    Rows are gathered by mode, tenant and shard before the write, so a shard gets
    few files and a large one is split.
    """
    stored = {c for columns in KIND_STORED.values() for c in columns}
    key = F.coalesce(*[F.when(F.col("shard_key") == c, F.col(c)) for c in rows.columns if c in stored])
    placed = rows.join(profiles_raw.select("tenant", "shard_key"), "tenant") \
        .withColumn("shard", shard_of(key, shards)).drop("shard_key")
    incoming, by = os.path.join(root, "_incoming", uuid.uuid4().hex), ("mode", "tenant", "shard")
    placed.hint("rebalance", *by).write.partitionBy(*by).parquet(incoming)
    return incoming


def collection_folders(profiles_raw: DataFrame, root: str, mode: str) -> dict[str, str]:
    """Folder of each tenant's collection."""
    return {r["tenant"]: os.path.join(root, r["db"], r["collection"]) for r in
            profiles_raw.select("tenant", F.col(f"{mode}_database").alias("db"), "collection").collect()}


def place_rows(spark: SparkSession, incoming: str, profiles_raw: DataFrame, root: str, run_id: str) -> dict[str, Exception]:
    """Rename each tenant's folders in ``incoming`` into its collections; returns errors by tenant.

    A folder that an earlier attempt of the run has put there is complete and
    stays, so repeating a run adds nothing.
    """
    fs, to_path = _hadoop(spark, root)
    folders_in = lambda path, column: [(unquote(f.getPath().getName().removeprefix(f"{column}=")), f.getPath()) for f in fs.listStatus(path)
                                       if f.getPath().getName().startswith(f"{column}=")]
    failed = {}
    for mode, of_mode in folders_in(to_path(incoming), "mode"):
        collections = collection_folders(profiles_raw, root, mode)
        for tenant, folder in folders_in(of_mode, "tenant"):
            target = to_path(os.path.join(collections[tenant], f"run_id={run_id}", folder.getName()))
            try:
                if not fs.exists(target):
                    fs.mkdirs(target.getParent())
                    if not fs.rename(folder, target):
                        raise OSError(f"cannot move {folder} to {target}")
            except Exception as error:
                failed[tenant] = error
    fs.delete(to_path(incoming), True)
    return failed


def store_rows(rows: DataFrame, profiles_raw: DataFrame, root: str, run_id: str,
               mode: str = "batch", shards: int = 8) -> None:
    """Append ``rows`` (with a tenant column) to the tenants' collections, in one pass for all tenants."""
    incoming = gather_rows(rows.withColumn("mode", F.lit(mode)), profiles_raw, root, shards)
    for error in place_rows(rows.sparkSession, incoming, profiles_raw, root, run_id).values():
        raise error


def append_to_store(df: DataFrame, profiles_raw: DataFrame, root: str, batch_name: str,
                    mode: str = "batch") -> None:
    """Append rows (with a tenant column) to each tenant's ``<database>/<collection>`` table.

    ``batch_name`` keys the write: a new batch adds its rows, the same batch
    again adds none. Rows are never deduplicated.
    """
    store_rows(df, profiles_raw, root, batch_name, mode)


#: Start of the names of runs that hold the rows of others.
COMPACTED = "compacted-"


def read_manifest(spark: SparkSession, collection: str) -> dict:
    """The run that holds the collection's compacted rows, the runs it replaces, and the manifest's version."""
    fs, to_path = _hadoop(spark, collection)
    folder = to_path(os.path.join(collection, "_manifest"))
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
    if not versions:
        return {"version": 0, "compacted": None, "replaced": []}
    stream = fs.open(to_path(os.path.join(collection, "_manifest", f"{max(versions)}.json")))
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_manifest(spark: SparkSession, collection: str, manifest: dict) -> None:
    """Make ``manifest`` the collection's current one, in one step; fails if another has taken its version."""
    fs, to_path = _hadoop(spark, collection)
    path = os.path.join(collection, "_manifest", f"{manifest['version']}.json")
    stream = fs.create(to_path(f"{path}.part"), True)
    stream.write(json.dumps(manifest).encode())
    stream.close()
    if fs.exists(to_path(path)) or not fs.rename(to_path(f"{path}.part"), to_path(path)):
        raise OSError(f"cannot write {path}")


def is_current(run_id: str, manifest: dict) -> bool:
    """Whether the rows of a run folder count in its collection."""
    return run_id == manifest["compacted"] or not (run_id.startswith(COMPACTED) or run_id in manifest["replaced"])


def read_store(spark: SparkSession, profiles_raw: DataFrame, root: str, kind: str, mode: str = "batch",
               run_id: str | None = None) -> DataFrame:
    """Rows of the tenants' collections of ``kind``, as their manifests say, or those that one run has added."""
    schema = ", ".join(["tenant string", *[f"{c} {t}" for c, t in POSITION.items()],
                        *[f"{c} string" for c in KIND_STORED[kind]], "run_id string", "shard int"])
    out = spark.createDataFrame([], schema)
    places = profiles_raw.filter(F.col("data_kind") == kind).select(f"{mode}_database", "collection").distinct()
    for database, collection in places.collect():
        path = os.path.join(root, database, collection)
        part = read_table_or_empty(spark, path, schema)
        if run_id:
            part = part.filter(F.col("run_id") == run_id)
        else:
            manifest = read_manifest(spark, path)
            part = part.filter((F.col("run_id") == F.lit(manifest["compacted"] or "")) |
                               ~(F.col("run_id").startswith(COMPACTED) | F.col("run_id").isin(manifest["replaced"])))
        out = out.unionByName(part)
    return out.drop("run_id", "shard")


def write_quarantine(rejected: DataFrame, source: str | Column, root: str, run_id: str | Column) -> None:
    """Write what a run did not store (``tenant``, its position and ``reason``) to ``<root>/quarantine``."""
    position = [F.col(c) if c in rejected.columns else F.lit(None).cast(t).alias(c) for c, t in POSITION.items()]
    source = source if isinstance(source, Column) else F.lit(source)
    write_run(rejected.select(source.alias("source"), "tenant", *position, "reason"),
              os.path.join(root, "quarantine"), run_id, ("tenant",))
