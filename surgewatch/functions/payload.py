"""Strict checks for event JSON, as column expressions.

An event payload is valid when it is well-formed UTF-8 that, apart from surrounding JSON
white space, is a single JSON object whose member ``eoiId`` is a string and whose member
``time`` is an integer (no fraction or exponent) that fits a bigint. Member names are
case-sensitive and other members are ignored.

The text is parsed once, as the first element of an array whose second element is a marker.
If the array has exactly these two elements, the text is one JSON value with nothing after it.
``eoiId`` and ``time`` are read as VARIANT, which keeps the JSON type, so ``"time": 1.0`` or
``"time": "1"`` can be told apart from ``"time": 1``. Long numbers, deep nesting and repeated
names in other members do not matter; of a repeated ``eoiId`` or ``time`` the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four white-space characters JSON allows around a value: space, tab, LF, CR.
JSON_WHITESPACE = " \t\n\r"

# Quarantine reasons, in the order they are tested; the first that applies is reported.
QUARANTINE_REASONS = ("empty", "not_utf8", "not_json", "bad_eoi_id", "bad_time")

# VARIANT type names of JSON integers that fit a bigint; larger integers become decimals.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


_MARKER = "end of text"
_SCHEMA = f"array<struct<eoiId variant, time variant, `{_MARKER}` boolean>>"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}


def _decoded(text: Column, values: Column) -> Column:
    """Reason, ``eoi_id`` and ``time_ms`` of one text; ``values`` is the parsed array."""
    event = F.get(values, F.lit(0))
    blank = text.isNull() | (F.length(F.btrim(text, F.lit(JSON_WHITESPACE))) == 0)
    single = (F.size(values) == 2) & event.isNotNull() & F.get(values, F.lit(1))[_MARKER]
    is_text = F.schema_of_variant(event["eoiId"]) == "STRING"
    is_integer = F.schema_of_variant(event["time"]).isin(*_INTEGER_TYPES)
    reason = (
        F.when(blank, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~F.coalesce(single, F.lit(False)), F.lit("not_json"))
        .when(~F.coalesce(is_text, F.lit(False)), F.lit("bad_eoi_id"))
        .when(~F.coalesce(is_integer, F.lit(False)), F.lit("bad_time"))
    )
    return F.struct(
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(event["eoiId"], "$", "string")).alias("eoi_id"),
        F.when(reason.isNull(), F.try_variant_get(event["time"], "$", "bigint")).alias("time_ms"),
    )


def decode_event_json(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``eoi_id``, ``time_ms`` and ``reason`` (NULL when valid) decoded from ``text_col``.

    ``eoi_id`` is the decoded string exactly (escapes decoded, no trimming). The result is exploded
    from an array of one, because Spark would copy the parsing into any filter on a plain projection.
    """
    text = F.col(text_col)
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_MARKER}":true}}]'))
    parsed = F.array(F.from_json(marked, _SCHEMA, _STRICT))
    decoded = df.withColumn("_decoded", F.explode(F.transform(parsed, lambda values: _decoded(text, values))))
    return decoded.withColumns({name: F.col(f"_decoded.{name}") for name in ("reason", "eoi_id", "time_ms")}).drop("_decoded")
