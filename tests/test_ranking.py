"""Distributed ranks and medians equal their single-task definitions."""

import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantflow.operators.ranking import exact_median, sequence_number


def test_sequence_number_matches_row_number_with_hot_group(spark):
    rnd = random.Random(3)
    # Made-up rows: group 'hot' holds a third of them.
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", rnd.randint(0, 500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = sequence_number(df, ["g"], ["t", "id"], "r", num_partitions=7)
    ref = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    joined = got.join(ref, ["g", "t", "id"])
    assert joined.count() == 3000
    assert joined.filter(F.col("r") != F.col("r2")).count() == 0


def test_sequence_number_without_groups(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000)
    got = sequence_number(df, [], ["k"], "r", num_partitions=5).collect()
    assert sorted((r["k"], r["r"]) for r in got) == [(k, k + 1) for k in range(1000)]


def test_exact_median_even_and_odd(spark):
    rnd = random.Random(5)
    data = [("a", float(rnd.randint(0, 100))) for _ in range(101)] + \
           [("b", float(rnd.randint(0, 100))) for _ in range(50)] + [("c", None), ("c", 4.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in data if k == g and v is not None]
        assert got[g] == statistics.median(vals)


def test_running_total_matches_window_sum(spark):
    from tenantflow.operators.ranking import running_total
    rnd = random.Random(9)
    # Made-up weighted rows; group 'hot' holds half of them.
    rows = [("hot" if i % 2 else f"g{i % 5}", i, rnd.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = running_total(df, ["g"], ["o"], "v", "rt", num_partitions=6)
    ref = df.withColumn("rt2", F.sum("v").over(Window.partitionBy("g").orderBy("o")
                                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = got.join(ref, ["g", "o", "v"])
    assert joined.count() == 2000
    assert joined.filter(F.col("rt") != F.col("rt2")).count() == 0


def test_empty_inputs(spark):
    from tenantflow.operators.analytics import approx_hot_devices
    from tenantflow.operators.ranking import running_total
    empty = spark.createDataFrame([], "g string, o int, v double")
    assert sequence_number(empty, ["g"], ["o"], "r").count() == 0
    assert exact_median(empty, ["g"], "v").count() == 0
    assert running_total(empty, ["g"], ["o"], "v", "rt").count() == 0
    none = spark.createDataFrame([], "tenant string, dev_id string")
    assert approx_hot_devices(none).count() == 0
