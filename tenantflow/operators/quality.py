"""Record quality: named rules per record kind, a score, failed rules and admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.operators.analytics import parse_day, parse_iso_micros

NUMBER_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_RE = r"^[0-9]+\z"
MAC_RE = r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z"
SENSOR_NUMBER_COLUMNS = ("acceleration", "acceleration_x", "acceleration_y", "humidity", "pressure",
                         "temperature")


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def review_rules(listing_id: Column, id_: Column, reviewer_id: Column, date: Column,
                 comments: Column) -> dict[str, Column]:
    """Rule name -> passes, for review records (names in alphabetical order)."""
    return {
        "comment": _ok(comments.rlike(r"(?U)\S")),
        "date": _ok(parse_day(date).isNotNull()),
        "ids": _ok(listing_id.rlike(DIGITS_RE) & id_.rlike(DIGITS_RE) & reviewer_id.rlike(DIGITS_RE)),
    }


def sensor_rules(row: DataFrame | None = None) -> dict[str, Column]:
    """Rule name -> passes, for stored sensor rows (names in alphabetical order)."""
    numbers = None
    for c in SENSOR_NUMBER_COLUMNS:
        test = F.col(c).rlike(NUMBER_RE)
        numbers = test if numbers is None else numbers & test
    return {
        "device": _ok(F.col("dev_id").rlike(MAC_RE)),
        "numbers": _ok(numbers),
        "time": _ok(parse_iso_micros(F.col("time")).isNotNull()),
    }


def score_rules(df: DataFrame, rules: dict[str, Column], minimum: float = 1.0) -> DataFrame:
    """Add score (passed / rules), errors (failed names, sorted) and admitted."""
    names = sorted(rules)
    errors = F.array_compact(F.array(*[F.when(~rules[n], F.lit(n)) for n in names]))
    passed = sum(rules[n].cast("int") for n in names)
    return df.withColumn("errors", errors) \
        .withColumn("score", passed / F.lit(float(len(names)))) \
        .withColumn("admitted", F.col("score") >= F.lit(minimum))


def quality_flags(reviews_raw: DataFrame, sensors_stored: DataFrame, minimum: float = 1.0) -> DataFrame:
    """Score, failed rules and admission for every batch-stored record of both kinds.

    ``reviews_raw`` holds stored review records with their source fields
    (listing_id, id, reviewer_id, date, comments); ``sensors_stored`` the
    stored sensor rows.
    """
    r = score_rules(reviews_raw, review_rules(F.col("listing_id"), F.col("id"), F.col("reviewer_id"),
                                              F.col("date"), F.col("comments")), minimum)
    s = score_rules(sensors_stored, sensor_rules(), minimum)
    cols = ["tenant", "file_id", "line_no", "score", "errors", "admitted"]
    return r.select(*cols).unionByName(s.select(*cols))


def quality_summary(flags: DataFrame, rules_by_tenant: DataFrame) -> DataFrame:
    """Checked and failed records per tenant and rule, plus rule 'all' (not admitted).

    ``rules_by_tenant`` lists (tenant, rule) pairs; failures are counted from
    the exploded error lists, so the per-rule counts combine map-side.
    """
    checked = flags.groupBy("tenant").agg(F.count(F.lit(1)).alias("checked"),
                                          F.count_if(~F.col("admitted")).alias("_not_admitted"))
    failed = flags.select("tenant", F.explode("errors").alias("rule")).groupBy("tenant", "rule") \
        .agg(F.count(F.lit(1)).alias("failed"))
    per_rule = rules_by_tenant.join(checked, "tenant").join(failed, ["tenant", "rule"], "left") \
        .select("tenant", "rule", "checked", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))
    overall = checked.select("tenant", F.lit("all").alias("rule"), "checked",
                             F.col("_not_admitted").cast("bigint").alias("failed"))
    return per_rule.unionByName(overall)


def _quality_sql():
    from tenantflow.plans.stored import BATCH_SENSORS_SQL, COMPLETE_REVIEWS_SQL
    iso = "^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{6}Z$"
    num = "^-?[0-9]+(\\.[0-9]+)?$"
    mac = "^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$"
    rev = f"""
SELECT tenant, file_id, line_no,
  coalesce(regexp_matches(comments, '\\S'), false) AS comment,
  coalesce(regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) AS date,
  coalesce(regexp_matches(listing_id, '^[0-9]+$') AND regexp_matches(id, '^[0-9]+$') AND regexp_matches(reviewer_id, '^[0-9]+$'), false) AS ids
FROM ({COMPLETE_REVIEWS_SQL})"""
    sen = f"""
SELECT tenant, file_id, line_no,
  coalesce(regexp_matches(dev_id, '{mac}'), false) AS device,
  coalesce({' AND '.join(f"regexp_matches({c}, '{num}')" for c in SENSOR_NUMBER_COLUMNS)}, false) AS numbers,
  coalesce(regexp_matches(time, '{iso}') AND try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ') IS NOT NULL, false) AS time
FROM ({BATCH_SENSORS_SQL})"""
    flags = f"""
SELECT tenant, file_id, line_no, CAST((comment::INT + date::INT + ids::INT) / 3.0 AS DOUBLE) AS score,
  list_filter([CASE WHEN NOT comment THEN 'comment' END, CASE WHEN NOT date THEN 'date' END,
               CASE WHEN NOT ids THEN 'ids' END], lambda x: x IS NOT NULL) AS errors,
  comment AND date AND ids AS admitted FROM ({rev})
UNION ALL
SELECT tenant, file_id, line_no, CAST((device::INT + numbers::INT + time::INT) / 3.0 AS DOUBLE) AS score,
  list_filter([CASE WHEN NOT device THEN 'device' END, CASE WHEN NOT numbers THEN 'numbers' END,
               CASE WHEN NOT time THEN 'time' END], lambda x: x IS NOT NULL) AS errors,
  device AND numbers AND time AS admitted FROM ({sen})
"""
    summary = f"""
WITH f AS ({flags}),
c AS (SELECT tenant, count(*) AS checked, count(*) FILTER (WHERE NOT admitted) AS not_admitted FROM f GROUP BY tenant),
r AS (SELECT tenant, unnest(CASE WHEN data_kind = 'reviews' THEN ['comment', 'date', 'ids']
                                 ELSE ['device', 'numbers', 'time'] END) AS rule FROM tenant_profiles),
e AS (SELECT tenant, unnest(errors) AS rule FROM f)
SELECT r.tenant, r.rule, c.checked, (SELECT count(*) FROM e WHERE e.tenant = r.tenant AND e.rule = r.rule) AS failed
FROM r JOIN c USING (tenant)
UNION ALL SELECT tenant, 'all', checked, not_admitted FROM c
"""
    return flags, summary


QUALITY_FLAGS_SQL, QUALITY_SUMMARY_SQL = _quality_sql()
