"""Access to the platform's input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("tenant_profiles", "staged_files", "review_rows", "sensor_rows",
                "topic_messages", "run_log")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy handles on the input tables of one folder.

    The tables' timestamps are UTC and the jobs cut hours, days and run stamps
    in UTC, so the session time zone is pinned to UTC.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self._frames: dict[str, DataFrame] = {}
        self.memo: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.folder, name)
            return self._frames[name]
        raise AttributeError(name)
