"""Alerts for silent streams, on small made-up messages that arrive in several files."""

import datetime as dt

from tenantflow import jobs
from tenantflow.streaming import silences
from tests.compare import diff, duck

DAY = dt.datetime(2024, 3, 1)
PROFILES = "tenant string, data_kind string, batch_topic string, stream_topic string, max_messages string"


def _arrive(spark, folder, *rows):
    """One more file of (topic, hour) rows, as a stream source sees them arrive."""
    times = [(topic, DAY + dt.timedelta(hours=hour, minutes=5)) for topic, hour in rows]
    spark.createDataFrame(times, "topic string, timestamp timestamp").coalesce(1).write.mode("append").parquet(folder)


def test_silences_equal_sql(spark, sf, odd):
    for folder in (sf, odd):
        assert diff(jobs.stream_silences(spark, folder), duck(folder), silences.STREAM_SILENCES_SQL) == ""


def test_one_alert_for_each_silence_raised_by_the_clock_alone(spark, tmp_path):
    profiles = spark.createDataFrame([("a", "sensors", "ba", "sa", "9"), ("b", "sensors", "bb", "sb", "9")], PROFILES)
    sent, ticks, root = (str(tmp_path / name) for name in ("sent", "ticks", "root"))

    def follow():
        read = spark.readStream.schema("topic string, timestamp timestamp")
        silences.watch_silences(read.parquet(sent), profiles, root, clock=read.parquet(ticks))
        last = silences.read_alerts(spark, root).collect()
        newest = max((r.batch_id for r in last), default=None)
        return sorted((r.tenant, r.silent_from.hour, r.silent_until and r.silent_until.hour, r.change) for r in last if r.batch_id == newest), len(last)

    _arrive(spark, sent, ("sa", 0), ("sb", 0), ("sb", 1), ("ba", 1))
    _arrive(spark, ticks, ("", 1))
    assert follow() == ([], 0)                                         # the hour that runs is never silent
    _arrive(spark, ticks, ("", 2))
    assert follow() == ([("a", 1, None, "raised")], 1)                 # no further message came
    _arrive(spark, ticks, ("", 5))
    assert follow() == ([("b", 2, None, "raised")], 2)                 # a's silence goes on without another alert
    assert follow()[1] == 2                                            # a restart without input says nothing
    _arrive(spark, sent, ("sa", 5), ("sb", 5))
    assert follow() == ([("a", 1, 5, "closed"), ("b", 2, 5, "closed")], 4)
    _arrive(spark, sent, ("sa", 4), ("sb", 2), ("sb", 3), ("sb", 4))   # late
    assert follow() == ([("a", 1, 4, "corrected"), ("b", 2, None, "withdrawn")], 6)
    assert [(r.tenant, r.silent_from.hour, r.silent_until.hour, r.hours) for r in silences.read_silences(spark, root).collect()] == [("a", 1, 4, 3)]


def test_no_messages_give_no_silences(spark, tmp_path):
    assert silences.read_silences(spark, str(tmp_path)).collect() == []
