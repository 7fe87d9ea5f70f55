"""Record-level steps over staged CSV records: missing values, completeness, reshaping.

Records arrive as string columns placed by header name (``review_rows`` and
``sensor_rows`` shapes, or the output of :mod:`tenantflow.sources.csv_files`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.functions.text import composite_key, is_missing, null_token
from tenantflow.operators.ranking import running_total
from tenantflow.profiles import (KIND_COLUMNS, REVIEW_COLUMNS, SENSOR_COLUMNS,
                                 SENSOR_HEADER_ALIASES, tenant_transform)



def null_tokens(rows: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Replace missing fields (empty text or a missing-value token) by null."""
    return rows.select("file_id", "line_no", *[null_token(F.col(c)).alias(c) for c in columns])


def all_present(columns, extra_present) -> F.Column:
    """True when every input column (and ``extra`` when the file has one) holds a value."""
    return _all_present(columns, extra_present)


def _all_present(columns, extra_present) -> F.Column:
    present = reduce(lambda a, b: a & b, [~is_missing(F.col(c)) for c in columns])
    return present & (~extra_present | ~is_missing(F.col("extra")))


def head_has_extra(head: F.Column, n_columns: int) -> F.Column:
    """True when the first line names more than ``n_columns`` columns."""
    names = F.split(F.regexp_replace(head, "\r$", ""), ",")
    return F.coalesce(F.size(names) > n_columns, F.lit(False))


def drop_incomplete(rows: DataFrame, staged: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Keep records whose every input column holds a value.

    The input columns are ``columns`` plus ``extra`` when the record's file
    header names one more column.
    """
    heads = staged.select("file_id", head_has_extra(F.col("head"), len(columns)).alias("_extra"))
    joined = rows.join(heads, "file_id", "left")
    extra = F.coalesce(F.col("_extra"), F.lit(False))
    return joined.filter(_all_present(columns, extra)).select("file_id", "line_no", *columns)


def complete_records(rows: DataFrame, accepted: DataFrame, kind: str) -> DataFrame:
    """Records of accepted files of ``kind`` with all input columns present.

    Carries the file's tenant, path, modification time and extra column name.
    Records of files whose tenant is of another kind never pass.
    """
    files = accepted.filter(F.col("kind") == kind) \
        .select("file_id", "tenant", "path", "modification_time", "extra_name")
    joined = rows.join(files, "file_id")
    return joined.filter(_all_present(KIND_COLUMNS[kind], F.col("extra_name").isNotNull()))


def incomplete_records(rows: DataFrame, accepted: DataFrame, kind: str) -> DataFrame:
    """Records of accepted files of ``kind`` that miss an input column."""
    files = accepted.filter(F.col("kind") == kind).select("file_id", "tenant", "extra_name")
    joined = rows.join(files, "file_id")
    return joined.filter(~_all_present(KIND_COLUMNS[kind], F.col("extra_name").isNotNull()))


def store_reviews(complete: DataFrame) -> DataFrame:
    """Stored review rows: tenant, file position, key, date, name, comments."""
    return tenant_transform(complete, "reviews", keep=("tenant", "file_id", "line_no"))


def store_sensors(complete: DataFrame) -> DataFrame:
    """Stored sensor rows: tenant, file position and the eight stored columns."""
    return tenant_transform(complete, "sensors", keep=("tenant", "file_id", "line_no"))


def drop_column(rows: DataFrame, name: str = "time") -> DataFrame:
    """Remove one column, values of the others unchanged."""
    return rows.drop(name)


def rename_column(rows: DataFrame, old: str = "readable_time", new: str = "time") -> DataFrame:
    """Drop the epoch ``time`` and rename ``old`` to ``new``."""
    return rows.drop("time").withColumnsRenamed({old: new})


def project_columns(rows: DataFrame) -> DataFrame:
    """Sensor records reshaped to the eight stored columns, in order."""
    return tenant_transform(rows, "sensors", keep=("file_id", "line_no"))


def review_keys(rows: DataFrame) -> DataFrame:
    """Composite review key of every record, text used as is."""
    return rows.select("file_id", "line_no",
                       composite_key(F.col("listing_id"), F.col("id"), F.col("reviewer_id"))
                       .alias("listing_id_id_reviewer_id"))


def rows_per_file(accepted: DataFrame, complete: DataFrame) -> DataFrame:
    """Complete records per accepted file, zero for files without any."""
    counts = complete.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    return accepted.select("file_id", "tenant").join(counts, "file_id", "left") \
        .select("file_id", "tenant", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def running_progress(complete: DataFrame) -> DataFrame:
    """Running count of complete records per file in line order.

    A file is capped in size by its tenant profile, so one file per window
    partition is a bounded group.
    """
    w = Window.partitionBy("file_id").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return complete.select("file_id", "line_no", F.count(F.lit(1)).over(w).alias("rows_so_far"))


def row_quota(complete: DataFrame, profiles_raw: DataFrame) -> DataFrame:
    """Each tenant's first N complete records in arrival order, N from max_messages.

    Arrival order is file modification time, path, file_id, line_no. Only
    files are ranked: a distributed running total of per-file record counts
    gives each file's records before it, files starting at or past N are
    dropped, and the records of the rest are numbered within their file (a
    group bounded by the size cap).
    """
    quota = profiles_raw.select("tenant", F.regexp_replace("max_messages", r"[,\s]", "")
                                .cast("bigint").alias("quota"))
    per_file = complete.groupBy("tenant", "file_id", "modification_time", "path") \
        .agg(F.count(F.lit(1)).alias("_rows"))
    files = running_total(per_file, ["tenant"], ["modification_time", "path", "file_id"], "_rows", "_through") \
        .join(quota, "tenant") \
        .withColumn("_before", F.col("_through") - F.col("_rows")) \
        .filter(F.col("_before") < F.col("quota")) \
        .select("file_id", "_before", "quota")
    w = Window.partitionBy("file_id").orderBy("line_no")
    ranked = complete.select("tenant", "file_id", "line_no").join(files, "file_id") \
        .withColumn("rank", (F.col("_before") + F.row_number().over(w)).cast("bigint"))
    return ranked.filter(F.col("rank") <= F.col("quota")).select("tenant", "file_id", "line_no", "rank")


def input_names(kind: str) -> list[str]:
    """Header names of the input columns of ``kind``, as written in files."""
    if kind == "sensors":
        inv = {v: k for k, v in SENSOR_HEADER_ALIASES.items()}
        return [inv.get(c, c) for c in SENSOR_COLUMNS]
    return list(REVIEW_COLUMNS)


def encode_records(complete: DataFrame, kind: str, rename_aliases: bool = False) -> DataFrame:
    """Add ``payload``: a JSON object of the record's input columns as strings.

    Members are named as in the file header (plus a trailing extra column);
    with ``rename_aliases`` the sensor device column is written ``dev_id``.
    """
    cols = KIND_COLUMNS[kind]
    names = list(cols) if rename_aliases else input_names(kind)
    keys = F.array(*[F.lit(n) for n in names])
    vals = F.array(*[F.col(c) for c in cols])
    with_extra_keys = F.when(F.col("extra_name").isNotNull(),
                             F.concat(keys, F.array(F.col("extra_name")))).otherwise(keys)
    with_extra_vals = F.when(F.col("extra_name").isNotNull(),
                             F.concat(vals, F.array(F.col("extra")))).otherwise(vals)
    return complete.withColumn("payload", F.to_json(F.map_from_arrays(with_extra_keys, with_extra_vals)))


_TOKENS_SQL = "('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null')"


def present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {c} NOT IN {_TOKENS_SQL})"


# Equivalent SQL (DuckDB), used by the tests, for the record-level steps.
NULL_TOKENS_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"CASE WHEN {present_sql(c)} THEN {c} END AS {c}" for c in REVIEW_COLUMNS) + " FROM review_rows"

_REVIEW_EXTRA = "coalesce(len(string_split(regexp_replace(s.head, '\\r$', ''), ',')) > 6, false)"
DROP_INCOMPLETE_SQL = ("SELECT r.file_id, r.line_no, " + ", ".join(f"r.{c}" for c in REVIEW_COLUMNS)
                       + " FROM review_rows r LEFT JOIN staged_files s USING (file_id) WHERE "
                       + " AND ".join(present_sql("r." + c) for c in REVIEW_COLUMNS)
                       + f" AND (NOT coalesce({_REVIEW_EXTRA}, false) OR {present_sql('r.extra')})")

COMPOSITE_KEY_SQL = "SELECT file_id, line_no, concat_ws('-', listing_id, id, reviewer_id) AS listing_id_id_reviewer_id FROM review_rows"

DROP_COLUMN_SQL = ("SELECT file_id, line_no, readable_time, acceleration, acceleration_x, acceleration_y, "
                   "acceleration_z, battery, humidity, pressure, temperature, dev_id, extra FROM sensor_rows")

RENAME_COLUMN_SQL = "SELECT file_id, line_no, readable_time AS time FROM sensor_rows"

PROJECT_COLUMNS_SQL = ("SELECT file_id, line_no, readable_time AS time, acceleration, acceleration_x, "
                       "acceleration_y, humidity, pressure, temperature, dev_id FROM sensor_rows")


def complete_sql(kind: str, admitted_sql: str) -> str:
    """DuckDB SQL of the complete records of accepted files of ``kind``."""
    table = "review_rows" if kind == "reviews" else "sensor_rows"
    cols = KIND_COLUMNS[kind]
    n = len(cols)
    present = " AND ".join(present_sql("r." + c) for c in cols)
    return (f"SELECT r.*, a.tenant, s.path, s.modification_time FROM {table} r "
            f"JOIN ({admitted_sql}) a USING (file_id) JOIN staged_files s USING (file_id) "
            f"JOIN tenant_profiles p ON p.tenant = a.tenant "
            f"WHERE a.reason IS NULL AND p.data_kind = '{kind}' AND {present} "
            f"AND (NOT coalesce(len(string_split(regexp_replace(s.head, '\\r$', ''), ',')) > {n}, false) "
            f"OR {present_sql('r.extra')})")


def missing_field_profile(rows: DataFrame, accepted: DataFrame, kind: str) -> DataFrame:
    """Per tenant and input column: records of accepted files, and those whose field is missing.

    Shows which columns make records incomplete. The trailing extra column
    counts only for files whose header has one. One row per tenant and column.
    """
    files = accepted.filter(F.col("kind") == kind).select("file_id", "tenant", "extra_name")
    joined = rows.join(files, "file_id")
    cols = list(KIND_COLUMNS[kind])
    aggs = [F.count(F.lit(1)).alias("_records"), F.count_if(F.col("extra_name").isNotNull()).alias("_with_extra")]
    aggs += [F.count_if(is_missing(F.col(c))).alias(c) for c in cols]
    aggs.append(F.count_if(F.col("extra_name").isNotNull() & is_missing(F.col("extra"))).alias("extra"))
    per_tenant = joined.groupBy("tenant").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols + ["extra"])
    long = per_tenant.selectExpr("tenant", "_records", "_with_extra",
                                 f"stack({len(cols) + 1}, {stack}) AS (column_name, missing)")
    records = F.when(F.col("column_name") == "extra", F.col("_with_extra")).otherwise(F.col("_records"))
    return long.select("tenant", "column_name", records.cast("bigint").alias("records"),
                       F.col("missing").cast("bigint").alias("missing")) \
        .filter(F.col("records") > 0)


def missing_field_sql(kind: str, admitted_sql: str) -> str:
    """DuckDB SQL of :func:`missing_field_profile` for ``kind``."""
    table = "review_rows" if kind == "reviews" else "sensor_rows"
    cols = KIND_COLUMNS[kind]
    n = len(cols)
    extra = f"coalesce(len(string_split(regexp_replace(s.head, '\\r$', ''), ',')) > {n}, false)"
    base = (f"SELECT a.tenant, r.*, {extra} AS has_extra FROM {table} r JOIN ({admitted_sql}) a USING (file_id) "
            f"JOIN staged_files s USING (file_id) JOIN tenant_profiles p ON p.tenant = a.tenant "
            f"WHERE a.reason IS NULL AND p.data_kind = '{kind}'")
    parts = [f"SELECT tenant, '{c}' AS column_name, count(*) AS records, "
             f"count(*) FILTER (WHERE NOT {present_sql(c)}) AS missing FROM ({base}) GROUP BY tenant" for c in cols]
    parts.append(f"SELECT tenant, 'extra', count(*) FILTER (WHERE has_extra), "
                 f"count(*) FILTER (WHERE has_extra AND NOT {present_sql('extra')}) FROM ({base}) GROUP BY tenant "
                 f"HAVING count(*) FILTER (WHERE has_extra) > 0")
    return " UNION ALL ".join(parts)
