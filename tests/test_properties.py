"""Properties: every record has one outcome, tenants stay apart, text functions match their definitions."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenantflow import jobs
from tenantflow.functions.text import NULL_TOKENS, archive_name, composite_key, is_missing
from tenantflow.plans import batch
from tenantflow.sources.tables import Tables


def test_reconciliation_law(spark, sf, odd):
    for folder in (sf, odd):
        for r in jobs.ingest_reconciliation(spark, folder).collect():
            assert r["read"] == r["stored"] + r["file_rejected"] + r["incomplete"] + r["malformed"] + r["over_quota"]
        quarantine = jobs.reject_quarantine(spark, folder)
        recon = jobs.ingest_reconciliation(spark, folder)
        stream_rejects = quarantine.filter((F.col("source") == "message") & F.col("tenant").isNotNull()
                                           & F.col("topic").startswith("stream")).count()
        assert stream_rejects == recon.filter(F.col("mode") == "stream") \
            .agg(F.sum(F.col("malformed") + F.col("over_quota"))).first()[0]


def test_tenants_stay_in_their_tables(spark, odd, tmp_path):
    t = Tables(spark, odd)
    root = str(tmp_path / "store")
    batch.ingest_staged_files(spark, t.staged_files, t.tenant_profiles, t.review_rows, t.sensor_rows, root)
    for r in t.tenant_profiles.collect():
        path = os.path.join(root, r["batch_database"], r["collection"])
        if os.path.exists(path) and any(p.startswith("run_id=") for p in os.listdir(path)):
            tenants = {x["tenant"] for x in spark.read.parquet(path).select("tenant").distinct().collect()}
            assert tenants <= {r["tenant"]}


def _archive(name, stamp):
    if "." in name:
        stem, ext = name.rsplit(".", 1)
        return f"{stem}_{stamp}.{ext}"
    return f"{name}_{stamp}"


texts = st.one_of(st.none(), st.sampled_from(list(NULL_TOKENS) + ["", " ", "none", "na", "N / A"]),
                  st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts,
                          st.text(alphabet="ab.c_", min_size=1, max_size=8)), min_size=1, max_size=30))
def test_text_functions_match_definitions(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, name string")
    got = df.select(composite_key(F.col("a"), F.col("b"), F.col("c")).alias("k"),
                    is_missing(F.col("a")).alias("m"),
                    archive_name(F.col("name"), F.lit("20240401_120000")).alias("x")).collect()
    for (a, b, c, name), r in zip(rows, got):
        assert r["k"] == "-".join(v for v in (a, b, c) if v is not None)
        assert r["m"] == (a is None or a == "" or a in NULL_TOKENS)
        assert r["x"] == _archive(name, "20240401_120000")
