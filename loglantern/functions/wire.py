"""Strict parsers for timestamps, integers and JSON from producers. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from loglantern.schemas import TEXT, struct

WHITESPACE_CHARS = " \t\r\n"

# ISO-8601 timestamp components. Spark's cast validates their ranges but is too lenient on its own.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# The column where the JSON parser stores records it could not fully parse.
CORRUPT_RECORD_COLUMN = "_flawed"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 date or timestamp, truncated to microseconds. The default zone is UTC."""
    trimmed = F.btrim(text, F.lit(WHITESPACE_CHARS))
    with_timezone = (
        F.when(
            trimmed.rlike(rf"\A{DATE_PATTERN}{TIME_PATTERN}{TIMEZONE_PATTERN}\z"),
            trimmed,
        )
        .when(
            trimmed.rlike(rf"\A{DATE_PATTERN}{TIME_PATTERN}\z"),
            F.concat(trimmed, F.lit("Z")),
        )
        .when(
            trimmed.rlike(rf"\A{DATE_PATTERN}\z"),
            F.concat(trimmed, F.lit("T00:00:00Z")),
        )
    )
    return with_timezone.try_cast("timestamp")


def parse_integer(text: Column | str, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign. Null if invalid or outside ``data_type``'s range."""
    trimmed = F.btrim(text, F.lit(WHITESPACE_CHARS))
    return F.when(trimmed.rlike(r"\A[+-]?\d+\z"), trimmed.try_cast(data_type))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into ``schema`` plus ``CORRUPT_RECORD_COLUMN``, which is null on success.

    Spark populates that column for both type mismatches and malformed JSON, and may return
    partial results in either case. Use ``is_json_object`` to distinguish the two.
    """
    return F.from_json(
        text, struct(schema, **{CORRUPT_RECORD_COLUMN: TEXT}), STRICT_JSON_OPTIONS
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is a well-formed JSON object, regardless of its field types."""
    # A string field accepts any JSON value, so only a syntax error marks the record as corrupt.
    parsed = parse_json_object(text, struct(_any=TEXT))
    return F.coalesce(
        text.rlike(r"\A[ \t\r\n]*\{") & parsed[CORRUPT_RECORD_COLUMN].isNull(),
        F.lit(False),
    )


def object_field_names(text: Column) -> Column:
    """Return the distinct top-level keys of a well-formed JSON object, or null for other input."""
    # json_object_keys accepts unescaped control characters, so validate those payloads separately.
    passes_precheck = text.rlike(r"\A[^\x00-\x1f]*\z") | is_json_object(text)
    return F.when(passes_precheck, F.array_distinct(F.json_object_keys(text)))
