"""Parsing and validation of invoice lines received as JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from cutline.functions.parsing import parse_clock_time
from cutline.operators.cleaning import clean_lines
from cutline.sources.fields import FIELD_TO_COLUMN, OK, REQUIRED_FIELDS, cast_raw_fields
from cutline.sources.schemas import STRING, schema_of

# Groups: everything up to the next number outside a string, and that number unless it is a key.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SCHEMA_WITH_SENTINEL = ArrayType(
    schema_of(**dict.fromkeys([*REQUIRED_FIELDS, "_seal"], VariantType()))
)
_TEXT_SCHEMA = schema_of(**dict.fromkeys(REQUIRED_FIELDS, STRING))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed columns, a ``status`` and, if rejected, a ``reason``.

    Spark's JSON reader parses numbers as doubles and ignores text after the first value.
    Numbers are therefore quoted first to preserve their exact text. A sentinel is also appended,
    which is parsed as the second array element only if the payload is exactly one JSON value.
    """
    sentinel = xxhash64("payload").cast("string")
    quoted = regexp_replace("payload", _NEXT_NUMBER, '$1"$2"')
    wrapped = concat(lit("["), quoted, lit(',{"_seal":"'), sentinel, lit('"}]'))

    body = get("_parsed", 0)
    trailer = get("_parsed", 1)
    is_object = isnotnull(body) & trailer["_seal"].try_cast("string").eqNullSafe(
        sentinel
    )
    reason = when(isnull("payload"), "no payload").when(~is_object, "not a JSON object")
    may_be_nested = col("payload").like("%{%{%")
    for field in REQUIRED_FIELDS:
        is_string_or_null = schema_of_variant(body[field]).isin("STRING", "VOID")
        # An object with duplicate keys is an invalid variant and reads as null; recheck as a string.
        is_missing = when(may_be_nested, isnull(from_json(quoted, _TEXT_SCHEMA)[field]))
        is_valid = coalesce(is_string_or_null, is_missing)
        reason = reason.when(~is_valid, f"{field} is neither text nor a number")
    raw = struct(
        *[body[field].try_cast("string").alias(field) for field in REQUIRED_FIELDS]
    )

    parsed = messages.withColumn(
        "_parsed", from_json(wrapped, _SCHEMA_WITH_SENTINEL, _STRICT_JSON)
    )
    extracted = parsed.withColumns({"raw": raw, "reason": reason})
    return cast_raw_fields(extracted, parse_clock_time).drop("_parsed", "raw")


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return cleaned invoice lines from the parsed messages with status ``ok``."""
    columns = [FIELD_TO_COLUMN[field] for field in REQUIRED_FIELDS]
    return clean_lines(parsed.where(col("status") == OK).select("message_id", *columns))
