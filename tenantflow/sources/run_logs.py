"""Run logs written as CSV files, one per topic: ``<mode>_log_<topic>.csv``.

Batch logs name the duration column ``exec Time`` and stream logs ``exec``;
older lines have no status. Both layouts load by position under one schema,
with the log name taken from the file name. A header line repeated by a
second writer becomes a row with stamp 'timestamp' (numbers null),
which the run-log operators skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG_SCHEMA = "stamp string, sleep int, chunk int, total bigint, exec_minutes double, status string"


def read_run_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Log lines of the CSV run logs at ``paths`` (files or folders) as the run-log table."""
    df = spark.read.schema(RUN_LOG_SCHEMA).option("header", "true").option("mode", "PERMISSIVE") \
        .option("pathGlobFilter", "*_log_*.csv").csv(paths)
    return df.select(F.col("_metadata.file_name").alias("log_name"), "stamp", "sleep", "chunk", "total",
                     "exec_minutes", "status")


def write_run_log_csv(lines: DataFrame, folder: str) -> None:
    """Append run-log lines as CSV, one folder per log name, in each log type's layout.

    Batch logs name the duration column ``exec Time`` and stream logs ``exec``.
    """
    for prefix, duration in (("batch_", "exec Time"), ("stream_", "exec")):
        part = lines.filter(F.col("log_name").startswith(prefix))
        part.select("log_name", "stamp", "sleep", "chunk", "total", F.col("exec_minutes").alias(duration), "status") \
            .write.mode("append").partitionBy("log_name").option("header", "true").csv(folder)
