"""Every job runs over the small table copy with nulls, repeated rows and repeated keys."""

import pytest

from tenantflow import jobs
from tenantflow.__main__ import job_names


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


def test_cli_lists_jobs(capsys):
    from tenantflow.__main__ import main
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "admit_files" in out and "batch_reviews" in out


@pytest.mark.parametrize("name", ["admit_files", "batch_reviews", "batch_sensors", "reject_quarantine",
                                  "ingest_reconciliation", "key_collisions", "tenant_usage_daily", "row_quota",
                                  "stream_quota", "quality_summary", "run_rate_outliers", "threshold_alerts",
                                  "late_messages", "hot_keys_topk", "feed_stream_topic"])
def test_plans_have_no_cartesian_product(spark, odd, name):
    plan = getattr(jobs, name)(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
