"""Staged CSV files read as all-string records.

Quoted fields may hold commas, doubled quotes and CR/LF line breaks, so the
reader runs in multi-line mode; such files are not splittable and a file is
read by one task, which keeps its records in order. The record position is
taken right after the scan and numbered per file (a file is bounded by the
tenant's size cap, so one file per window group is a bounded group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantflow.profiles import REVIEW_COLUMNS

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "PERMISSIVE"}


def csv_scan(spark: SparkSession, paths: str | list[str], columns=REVIEW_COLUMNS) -> DataFrame:
    """Read CSV files with a header into string columns plus file identity and line_no.

    ``file_id`` comes from a ``file_id=<n>`` folder when the files are laid
    out that way; ``source_file`` is the file path. An empty field reads as null.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)
    df = df.withColumn("source_file", F.col("_metadata.file_path")) \
        .withColumn("_seq", F.monotonically_increasing_id())
    if "file_id" not in df.columns:
        df = df.withColumn("file_id", F.regexp_extract("source_file", r"file_id=(\d+)", 1).cast("bigint"))
    w = Window.partitionBy("source_file").orderBy("_seq")
    return df.withColumn("line_no", F.row_number().over(w).cast("bigint")) \
        .select("file_id", "line_no", *columns, "source_file")


def write_csv_files(records: DataFrame, folder: str, columns=REVIEW_COLUMNS) -> None:
    """Write records as one CSV file per ``file_id`` (header, LF line ends, RFC 4180 quoting)."""
    records.repartition("file_id").sortWithinPartitions("file_id", "line_no") \
        .select("file_id", *columns).write.partitionBy("file_id") \
        .option("header", "true").option("escape", '"').option("quote", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("emptyValue", "").option("lineSep", "\n").mode("overwrite").csv(folder)
