"""JSON message codec: payload text, permissive parsing and the well-formed test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def decode_payload(value: Column) -> Column:
    """Message bytes read as UTF-8 text (escapes inside the JSON are kept)."""
    return value.cast("string")


def parse_message(text: Column, fields) -> Column:
    """Parse ``text`` against all-string ``fields``; null unless it is exactly one JSON object.

    Keys match exactly (case-sensitive); numbers and booleans keep their JSON
    text; missing keys and JSON nulls give null; unknown keys are ignored.
    Spark's parser stops after the first value. So the text is read as the
    first of two array elements, and the second, which holds the text's own
    hash, must come right after it.
    """
    end = F.xxhash64(text).cast("string")
    kind = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, "_end")]))
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), end, F.lit('"}]')), kind,
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parsed value is bound to a name; Spark would parse the text again for each use of the expression.
    one = F.transform(F.array(both), lambda b: F.when((F.size(b) == 2) & (F.get(b, F.lit(1))["_end"] == end), F.get(b, F.lit(0))))
    return F.get(one, F.lit(0))


def well_formed(parsed: Column) -> Column:
    """True when the parsed struct came from one JSON object."""
    return parsed.isNotNull()
