"""File admission: route staged files to tenants and check name, size and header.

Files are verdicts from the staging listing (path, length, modification time
and first line), so no file content is opened to decide admission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.functions.text import archive_name, base_name, is_visible, parent_folder
from tenantflow.profiles import load_profiles

def visible_files(staged: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Listing rows of files directly in the staging folder, with their base name."""
    return staged.filter(is_visible(F.col("path"), staging_dir)) \
        .withColumn("name", base_name(F.col("path")))


def _prefix_matches(files: DataFrame, prof: DataFrame) -> DataFrame:
    """Attach the profile whose prefix starts ``name`` (left join, at most one match).

    Every beginning of the name is looked up, so the join is on equal values
    however many tenants there are.
    """
    begins = files.filter(F.length("name") > 0) \
        .select("file_id", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("k"), "name") \
        .select("file_id", F.expr("substring(name, 1, k)").alias("prefix"))
    return files.join(begins.join(prof, "prefix"), "file_id", "left")


def route_by_prefix(staged: DataFrame, profiles_raw: DataFrame,
                    staging_dir: str | None = None) -> DataFrame:
    """Visible files with the tenant (and its profile fields) their name routes to."""
    prof = load_profiles(profiles_raw)
    return _prefix_matches(visible_files(staged, staging_dir), prof)


def file_verdicts(staged: DataFrame, profiles_raw: DataFrame,
                staging_dir: str | None = None) -> DataFrame:
    """Routed files with the first failing check as ``reason`` and ``accepted``.

    Checks in order: tenant, lower-case '.csv' extension, size cap (equal
    passes), header prefix of the first line. Also gives ``extra_name``, the
    name of a trailing column beyond the tenant header, when there is one.
    """
    routed = route_by_prefix(staged, profiles_raw, staging_dir)
    reason = (
        F.when(F.col("tenant").isNull(), F.lit("no_tenant"))
        .when(~F.col("name").endswith(".csv"), F.lit("extension"))
        .when(F.col("length") > F.col("max_bytes"), F.lit("size"))
        .when(F.col("head").isNull() | ~F.col("head").startswith(F.col("header")), F.lit("header"))
    )
    head_names = F.split(F.regexp_replace(F.col("head"), "\r$", ""), ",")
    extra = F.when(F.size(head_names) > F.size(F.col("columns")),
                   F.element_at(head_names, F.size(F.col("columns")) + 1))
    return routed.withColumn("reason", reason) \
        .withColumn("accepted", F.col("reason").isNull()) \
        .withColumn("extra_name", extra)


def admit_files(staged: DataFrame, profiles_raw: DataFrame,
                staging_dir: str | None = None) -> DataFrame:
    """Verdict per visible staged file: file_id, name, tenant, accepted, reason."""
    return file_verdicts(staged, profiles_raw, staging_dir) \
        .select("file_id", "name", "tenant", "accepted", "reason")


def accepted_files(staged: DataFrame, profiles_raw: DataFrame,
                   staging_dir: str | None = None) -> DataFrame:
    """Accepted files with tenant, kind, columns and extra column name."""
    return file_verdicts(staged, profiles_raw, staging_dir).filter("accepted") \
        .select("file_id", "path", "name", "modification_time", "length", "head",
                "tenant", "kind", "columns", "extra_name")


def check_extension(staged: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Whether each visible file name ends in lower-case '.csv'."""
    return visible_files(staged, staging_dir) \
        .select("file_id", "name", F.col("name").endswith(".csv").alias("ok"))


def check_header(staged: DataFrame, profiles_raw: DataFrame,
                 staging_dir: str | None = None) -> DataFrame:
    """Whether each routed file's first line starts with its tenant's header."""
    routed = route_by_prefix(staged, profiles_raw, staging_dir).filter(F.col("tenant").isNotNull())
    ok = F.coalesce(F.col("head").startswith(F.col("header")), F.lit(False))
    return routed.select("file_id", "tenant", ok.alias("ok"))


def check_size(staged: DataFrame, profiles_raw: DataFrame,
               staging_dir: str | None = None) -> DataFrame:
    """Whether each routed file is within its tenant's size cap (equal passes)."""
    routed = route_by_prefix(staged, profiles_raw, staging_dir).filter(F.col("tenant").isNotNull())
    return routed.select("file_id", "tenant", "length",
                         (F.col("length") <= F.col("max_bytes")).alias("ok"))


def admission_summary(staged: DataFrame, profiles_raw: DataFrame,
                      staging_dir: str | None = None) -> DataFrame:
    """Files and bytes per tenant and outcome ('accepted' or the rejection reason)."""
    verdicts = file_verdicts(staged, profiles_raw, staging_dir)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return verdicts.groupBy("tenant", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))


def archive_names(staged: DataFrame, stamp: str, staging_dir: str | None = None) -> DataFrame:
    """Archived base name of each visible file for run stamp ``stamp``."""
    return visible_files(staged, staging_dir).select(
        "file_id", "name", archive_name(F.col("name"), F.lit(stamp)).alias("archived"))


def archive_moves(accepted: DataFrame, stamp: str) -> DataFrame:
    """Ledger rows (file_id, source, destination) moving files to ``processed/``."""
    dest = F.concat(parent_folder(F.col("path")), F.lit("processed/"),
                    archive_name(F.col("name"), F.lit(stamp)))
    return accepted.select("file_id", F.col("path").alias("source"), dest.alias("destination"))


# Equivalent SQL (DuckDB), used by the tests, for the admission verdicts, over the input tables.
ADMIT_FILES_SQL = r"""
WITH prof AS (
  SELECT tenant, file_name_prefix AS prefix, file_size AS max_bytes,
         regexp_replace(header_structure, '\s+', '', 'g') AS header
  FROM tenant_profiles),
vis AS (
  SELECT file_id, path, length, head, regexp_extract(path, '[^/]*$') AS name
  FROM staged_files WHERE NOT regexp_matches(path, '/processed/[^/]*$')),
routed AS (
  SELECT v.*, p.tenant, p.max_bytes, p.header FROM vis v
  LEFT JOIN prof p ON starts_with(v.name, p.prefix))
SELECT file_id, name, tenant,
  CASE WHEN tenant IS NULL THEN 'no_tenant'
       WHEN NOT suffix(name, '.csv') THEN 'extension'
       WHEN length > max_bytes THEN 'size'
       WHEN head IS NULL OR NOT starts_with(head, header) THEN 'header' END AS reason
FROM routed
"""
ADMIT_FILES_VERDICT_SQL = f"SELECT file_id, name, tenant, reason IS NULL AS accepted, reason FROM ({ADMIT_FILES_SQL})"

ROUTE_BY_PREFIX_SQL = f"SELECT file_id, name, tenant FROM ({ADMIT_FILES_SQL})"

CHECK_EXTENSION_SQL = r"""
SELECT file_id, regexp_extract(path, '[^/]*$') AS name, suffix(regexp_extract(path, '[^/]*$'), '.csv') AS ok
FROM staged_files WHERE NOT regexp_matches(path, '/processed/[^/]*$')
"""

CHECK_HEADER_SQL = r"""
SELECT s.file_id, p.tenant, coalesce(starts_with(s.head, regexp_replace(p.header_structure, '\s+', '', 'g')), false) AS ok
FROM staged_files s JOIN tenant_profiles p ON starts_with(regexp_extract(s.path, '[^/]*$'), p.file_name_prefix)
WHERE NOT regexp_matches(s.path, '/processed/[^/]*$')
"""

CHECK_SIZE_SQL = r"""
SELECT s.file_id, p.tenant, s.length, s.length <= p.file_size AS ok
FROM staged_files s JOIN tenant_profiles p ON starts_with(regexp_extract(s.path, '[^/]*$'), p.file_name_prefix)
WHERE NOT regexp_matches(s.path, '/processed/[^/]*$')
"""

ADMISSION_SUMMARY_SQL = f"""
SELECT a.tenant, coalesce(a.reason, 'accepted') AS outcome, count(*) AS files, CAST(sum(s.length) AS BIGINT) AS bytes
FROM ({ADMIT_FILES_SQL}) a JOIN staged_files s USING (file_id) GROUP BY 1, 2
"""

ARCHIVE_NAME_SQL = r"""
SELECT file_id, name,
  CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) || '_20240401_120000' || regexp_extract(name, '(\.[^.]*)$', 1)
       ELSE name || '_20240401_120000' END AS archived
FROM (SELECT file_id, regexp_extract(path, '[^/]*$') AS name FROM staged_files
      WHERE NOT regexp_matches(path, '/processed/[^/]*$'))
"""

ARCHIVE_PROCESSED_SQL = f"""
SELECT a.file_id, s.path AS source,
  regexp_extract(s.path, '^(.*/)[^/]*$', 1) || 'processed/' || x.archived AS destination
FROM ({ADMIT_FILES_SQL}) a JOIN staged_files s USING (file_id) JOIN ({ARCHIVE_NAME_SQL}) x USING (file_id)
WHERE a.reason IS NULL
"""
