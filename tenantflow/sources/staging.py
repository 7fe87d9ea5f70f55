"""Real staging folders: the listing of staged files and their CSV records.

The listing has the layout the admission operators expect (file_id, path,
modification_time, length, head); ``file_id`` is a hash of the file version
(path, time, length), so a replaced upload gets a new id. Records get their
columns from the header of their own file, so a trailing extra column keeps its
values and a reordered header never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantflow.functions.text import is_missing
from tenantflow.profiles import KIND_COLUMNS, SENSOR_HEADER_ALIASES
from tenantflow.sources.csv_files import CSV_OPTIONS


def _listing(files: DataFrame) -> DataFrame:
    head = F.when(F.col("length") > 0, F.substring_index(F.col("content").cast("string"), "\n", 1))
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        "path", F.col("modificationTime").alias("modification_time"), "length", head.alias("head"))


#: Larger files are read line by line to find the first one, instead of whole.
WHOLE_FILE = 16 << 20


def _same_path(path) -> Column:
    """Spark's sources write local paths with one or three slashes."""
    return F.regexp_replace(path, "^file:/+", "/")


def _scanned_path() -> Column:
    """The path of a row's file as :func:`_same_path` writes it; Spark gives it as a URL, in which ``+`` is no space."""
    return _same_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def list_staged_files(spark: SparkSession, staging_dir: str, whole: int = WHOLE_FILE) -> DataFrame:
    """One row per file below ``staging_dir`` (archive subfolders included), with its first line.

    Files above ``whole`` bytes never lie in memory as a whole: the length filter
    reaches both scans, and only the first line of such a file is kept.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(staging_dir)
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(staging_dir) \
        .filter(F.col("_metadata.file_size") > whole) \
        .select("value", _scanned_path().alias("_path"),
                F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at")) \
        .groupBy("_path").agg(F.min_by("value", "at").alias("head"))
    large = files.filter(F.col("length") > whole).select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"), "path",
        F.col("modificationTime").alias("modification_time"), "length", _same_path(F.col("path")).alias("_path"))
    return _listing(files.filter(F.col("length") <= whole)).unionByName(large.join(lines, "_path", "left").drop("_path"))


def list_waiting_files(spark: SparkSession, staging_dir: str) -> DataFrame:
    """File versions that lie directly in ``staging_dir`` now; no file is opened."""
    return spark.read.format("binaryFile").load(staging_dir).select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"), "path",
        F.col("modificationTime").alias("modification_time"), "length")


def _placed(names: Column, values: Column, kind: str) -> list[Column]:
    """The columns of ``kind`` by their place in the file's header, and ``extra`` for all others.

    A record is complete only if its extra columns hold a value too, so one
    missing value empties ``extra``. A repeated name counts as extra.
    """
    known = F.array(*[F.lit(c) for c in KIND_COLUMNS[kind]])
    others = F.filter(F.arrays_zip(F.sequence(F.lit(1), F.size(names)).alias("at"), names.alias("name")),
                      lambda x: ~F.array_contains(known, x["name"]) | (F.array_position(names, x["name"]) != x["at"]))
    extras = F.transform(others, lambda x: F.get(values, x["at"] - 1))
    return [*[F.get(values, (F.array_position(names, F.lit(c)) - 1).cast("int")).alias(c) for c in KIND_COLUMNS[kind]],
            F.when(~F.exists(extras, is_missing), F.get(extras, F.lit(0))).alias("extra")]


def read_staged_records(spark: SparkSession, staging_dir: str, accepted: DataFrame, kind: str) -> DataFrame:
    """CSV records of the accepted files of ``kind`` in ``staging_dir``, with file_id and line_no.

    One scan reads the files of every header by position, and each file's own
    header, joined by its path, names the columns. Only the width of the widest
    header and the size of the largest accepted file reach the driver; larger
    files aren't opened.
    """
    files = accepted.filter(F.col("kind") == kind) \
        .select("file_id", _same_path(F.col("path")).alias("_path"), "length", F.split(F.rtrim("head", F.lit("\r")), ",").alias("_names"))
    for name, meant in SENSOR_HEADER_ALIASES.items():
        files = files.withColumn("_names", F.transform("_names", lambda x: F.when(x == name, meant).otherwise(x)))
    width, largest = files.agg(F.max(F.size("_names")), F.max("length")).first()
    places = [f"_{i}" for i in range(width or 1)]
    rows = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in places])) \
        .options(**CSV_OPTIONS, pathGlobFilter="*.csv").csv(staging_dir) \
        .filter(F.col("_metadata.file_size") <= (largest or 0)) \
        .select(F.array(*places).alias("_values"), _scanned_path().alias("_path"), F.monotonically_increasing_id().alias("_seq"))
    order = Window.partitionBy("file_id").orderBy("_seq")
    return rows.join(files, "_path").withColumn("line_no", F.row_number().over(order).cast("bigint")) \
        .select("file_id", "line_no", *_placed(F.col("_names"), F.col("_values"), kind))
