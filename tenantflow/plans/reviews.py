"""The tenants' table of current reviews, kept beside their collections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.operators.merged import current_reviews, merge_states, review_states
from tenantflow.plans.store import runs_of, write_run
from tenantflow.streaming.sinks import read_table_or_empty

_FIELD = "struct<at: timestamp, value: string>"
STATES_SCHEMA = (f"tenant string, listing_id_id_reviewer_id string, date {_FIELD}, reviewer_name {_FIELD}, "
                 f"comments {_FIELD}, updated_at timestamp, versions bigint, run_id string")
MERGED_SCHEMA = "source string, upto bigint, run_id string"


def _numbered(run: int) -> str:
    return f"{run:09d}"


def merge_reviews(versions: DataFrame, root: str) -> None:
    """Merge new review versions into the table ``<root>/current_reviews``, which has one row per review.

    ``versions`` may hold all that there is: of each file or topic partition
    (``source``) only versions past the last merged ``place`` are new, so the same
    input again changes nothing. Each merge writes the whole table as the next
    version, and readers take the last one. What a merge has read is written
    first; it counts once its version is there.
    """
    spark = versions.sparkSession
    states, merged = os.path.join(root, "current_reviews"), os.path.join(root, "merged_reviews")
    last = max(runs_of(spark, states), default=_numbered(0))
    known = read_table_or_empty(spark, merged, MERGED_SCHEMA).filter(F.col("run_id") <= last).groupBy("source").agg(F.max("upto").alias("upto"))
    new = versions.join(known, "source", "left").filter(F.col("upto").isNull() | (F.col("place") > F.col("upto"))).drop("upto")
    run_id = _numbered(int(last) + 1)
    write_run(new.groupBy("source").agg(F.max("place").alias("upto")), merged, run_id)
    if run_id in runs_of(spark, merged):
        old = read_table_or_empty(spark, states, STATES_SCHEMA).filter(F.col("run_id") == last).drop("run_id")
        write_run(merge_states(old.unionByName(review_states(new))), states, run_id)


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per review with its current state."""
    states = os.path.join(root, "current_reviews")
    last = max(runs_of(spark, states), default="")
    return current_reviews(read_table_or_empty(spark, states, STATES_SCHEMA).filter(F.col("run_id") == last))
