"""Text functions over columns: missing values, keys, stamps and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that count as missing besides the empty string: the default
# missing-value markers of the pandas CSV reader. Matching is exact and
# case-sensitive, without trimming.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

RUN_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def is_missing(c: Column) -> Column:
    """True when the field is null, empty or one of the missing-value tokens."""
    return c.isNull() | (c == F.lit("")) | c.isin(*NULL_TOKENS)


def null_token(c: Column) -> Column:
    """The field, or null when it is missing."""
    return F.when(~is_missing(c), c)


def composite_key(*cols: Column, sep: str = "-") -> Column:
    """Join the non-null parts with ``sep``; all parts null gives ''."""
    return F.concat_ws(sep, *cols)


def run_stamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in the session time zone (UTC)."""
    return F.date_format(ts, RUN_STAMP_FORMAT)


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Path up to and including the last '/'."""
    return F.regexp_extract(path, r"^(.*/)[^/]*$", 1)


def is_visible(path: Column, staging_dir: str | None = None) -> Column:
    """True when the file lies directly in the staging folder.

    With ``staging_dir`` the parent folder must equal it; without it, any
    folder except an archive folder named ``processed`` counts as staging.
    """
    if staging_dir is not None:
        return parent_folder(path) == F.lit(staging_dir.rstrip("/") + "/")
    return ~parent_folder(path).endswith("/processed/")


def archive_name(name: Column, stamp: Column) -> Column:
    """``<stem>_<stamp><extension>``, splitting the name at its last dot."""
    has_dot = name.contains(".")
    stem = F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    return F.when(has_dot, F.concat(stem, F.lit("_"), stamp, ext)) \
        .otherwise(F.concat(name, F.lit("_"), stamp))


def strip_white_space(c: Column) -> Column:
    """Remove all white space (used to read header text as written in contracts)."""
    return F.regexp_replace(c, r"\s+", "")


def quota_number(c: Column) -> Column:
    """Read a quota written with thousands commas and stray spaces ('50,000 ')."""
    return F.regexp_replace(c, r"[,\s]", "").cast("bigint")


# Equivalent SQL (DuckDB), used by the tests, for the run stamp of staged files.
RUN_STAMP_SQL = "SELECT file_id, strftime(modification_time, '%Y%m%d_%H%M%S') AS stamp FROM staged_files"
