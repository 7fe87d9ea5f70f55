"""Moves of ingested files out of the staging folder, by a ledger that survives stops."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.plans.store import _hadoop, runs_of, write_run


def _lying_there(ledger: DataFrame) -> DataFrame:
    """The rows whose source may still lie in its folder, by a listing of these folders.

    A file counts by its name, length and time, however its path is written.
    Spark lists no names that start with ``_`` or ``.``, so rows with such names all stay.
    """
    spark = ledger.sparkSession
    name = lambda path: F.substring_index(path, "/", -1)
    rows = ledger.withColumns({"_name": name("source"), "_at": F.unix_millis("modification_time")})
    hidden = F.col("_name").startswith("_") | F.col("_name").startswith(".")
    folders = []
    for r in ledger.select(F.regexp_replace("source", "[^/]*$", "").alias("folder")).distinct().toLocalIterator():
        folder = r["folder"] or "."
        fs, to_path = _hadoop(spark, folder)
        if fs.exists(to_path(folder)):
            folders.append(re.sub(r"([*?{}\[\]\\])", r"\\\1", folder))  # no patterns
    if not folders:
        return rows.filter(hidden)
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", ignoreMissingFiles="true").load(folders) \
        .select(name("path").alias("_name"), "length", F.unix_millis("modificationTime").alias("_at"))
    return rows.filter(~hidden).join(files, ["_name", "length", "_at"], "left_semi").unionByName(rows.filter(hidden))


def move_files(ledger: DataFrame) -> DataFrame:
    """Rename each ``source`` to its ``destination``; returns the rows that could not be moved.

    Only the version that the ledger names is moved: a file that was replaced
    since then waits for its own run. An existing destination is never
    overwritten, and a source that is gone was moved before. Only rows whose
    source may still be there come to the driver, one partition at a time; no
    content does.
    """
    spark = ledger.sparkSession
    left = []
    for r in _lying_there(ledger).select("source", "destination", "length", "_at").toLocalIterator():
        fs, to_path = _hadoop(spark, r["source"])
        source, destination = to_path(r["source"]), to_path(r["destination"])
        if not fs.exists(source):
            continue
        status = fs.getFileStatus(source)
        if (status.getLen(), status.getModificationTime()) != (r["length"], r["_at"]):
            continue
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            left.append((r["source"], r["destination"]))
    return spark.createDataFrame(left, "source string, destination string")


def finish_moves(spark: SparkSession, root: str, ledger: str, done: str, schema: str) -> None:
    """Carry out the moves of every run that has ended, those of a stopped call included."""
    from tenantflow.streaming.sinks import read_table_or_empty

    moved = os.path.join(root, f"{ledger}_moved")
    waiting = (runs_of(spark, os.path.join(root, ledger)) & runs_of(spark, os.path.join(root, done))) - runs_of(spark, moved)
    if waiting:
        intended = read_table_or_empty(spark, os.path.join(root, ledger), schema).filter(F.col("run_id").isin(*waiting))
        left = move_files(intended).withColumn("left", F.lit(True))
        result = intended.join(left, ["source", "destination"], "left").select("run_id", "file_id", F.col("left").isNull().alias("moved"))
        write_run(result, moved, F.col("run_id"))
