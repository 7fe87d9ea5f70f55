"""Exact ranks and medians over large groups without sending a group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` moves every row of a
group into one task, which breaks when one tenant or topic holds a third of
the data. Here the rows are range-partitioned on (group, order) instead, so a
hot group spans many tasks; each task numbers its rows locally and a small
per-(task, group) count table supplies the offsets to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.session import ensure_checkpoint_dir


def sequence_number(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                    name: str = "rank", num_partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in the order of ``order_cols``.

    The order columns should make each row's position unique within its group
    (ties are numbered in an arbitrary order). Runs one job eagerly to write
    the ordered rows to the checkpoint folder.

    Set ``few_groups`` only if the number of groups doesn't grow with the rows,
    as with tenants or topics. The counts of tasks and groups then go to the
    rows; otherwise the rows are shuffled once more to meet their counts.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # monotonically_increasing_id = task index << 33 | row index within the task.
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_task", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_task"), 33))
    # The range sampler is seeded per RDD, so two evaluations of this plan could
    # cut the ranges differently. A reliable checkpoint (in the shared folder)
    # fixes the numbered rows once for both uses below and cuts the lineage.
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    blocks = ordered.groupBy("_task", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(F.broadcast(blocks) if few_groups else blocks, ["_task", *group_cols])
    return ranked.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")) \
        .drop("_mid", "_task", "_pos", "_first", "_n", "_before")


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, name: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group; an even count averages the two middle values.

    Null values are ignored. Uses :func:`sequence_number`, so no group is
    collected into one task.
    """
    if not group_cols:
        one = exact_median(df.withColumn("_all", F.lit(0)), ["_all"], value_col, name)
        return one.drop("_all")
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = sequence_number(vals, group_cols, ["_v"], "_r")
    lo = F.floor((F.col("_cnt") + 1) / 2)
    hi = F.ceil((F.col("_cnt") + 1) / 2)
    mids = ranked.join(counts, group_cols)
    mids = mids.filter((F.col("_r") == lo) | (F.col("_r") == hi))
    return mids.groupBy(*group_cols).agg(F.avg("_v").alias(name))


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str,
                  name: str = "running_total", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value_col`` over the group's rows up to and including this one.

    Same scheme as :func:`sequence_number`: range-partition on (group, order),
    sum inside each task, and add the totals of the group's earlier tasks.
    The order columns should be unique within a group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols + order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .withColumn("_task", F.spark_partition_id())
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    local = Window.partitionBy("_task", *group_cols).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = ordered.withColumn("_local", F.sum(value_col).over(local))
    blocks = ordered.groupBy("_task", *group_cols).agg(F.sum(value_col).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ordered.join(blocks, ["_task", *group_cols])
    return out.withColumn(name, F.col("_before") + F.col("_local")).drop("_task", "_local", "_n", "_before")
