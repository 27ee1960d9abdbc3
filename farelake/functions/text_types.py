"""Strict parsing and type inference for numeric, timestamp and boolean strings.

Spark's casts are lenient: they trim whitespace and accept 'NaN', '1d' or a bare year. Loaders
need the strict patterns below to detect malformed input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A-?(?:[0-9]{1,18}(?:\.[0-9]+)?|\.[0-9]+)\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

# Type sets are bitmasks, so `bit_and` over a column gives the types valid for all its values.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "timestamp": 8}
INTEGER_TYPE_MASK = TYPE_BITS["bigint"] | TYPE_BITS["double"]

TYPE_PATTERNS = {
    "boolean": BOOLEAN_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "timestamp": TIMESTAMP_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def parse_text(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if invalid. A `timestamp` is parsed as UTC."""
    if data_type == "string":
        return text
    cast_input = F.concat(text, F.lit("Z")) if data_type == "timestamp" else text
    return F.when(text.rlike(TYPE_PATTERNS[data_type]), cast_input.try_cast(data_type))


def typed_literal(value: object, data_type: str) -> Column:
    """Cast a config value or its string form to a `data_type` literal. Naive timestamps are UTC."""
    text = str(value)
    if data_type == "timestamp":
        dt = datetime.fromisoformat(text)
        text = (dt if dt.tzinfo else dt.replace(tzinfo=UTC)).isoformat()
    return F.lit(text).cast(data_type)


def infer_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that `text` can be parsed as."""
    return (
        F.when(text.rlike(INTEGER_PATTERN), INTEGER_TYPE_MASK)
        .when(text.rlike(NUMBER_PATTERN), TYPE_BITS["double"])
        .when(parse_text(text, "timestamp_ntz").isNotNull(), TYPE_BITS["timestamp"])
        .when(text.rlike(BOOLEAN_PATTERN), TYPE_BITS["boolean"])
        .otherwise(0)
    )


def narrowest_type(
    mask: Column, candidates: Sequence[str] = tuple(TYPE_BITS)
) -> Column:
    """Return the first candidate type in `mask`, or 'string' if none match or the mask is null."""
    matches = [
        F.when(mask.bitwiseAND(TYPE_BITS[name]) != 0, name) for name in candidates
    ]
    return F.coalesce(*matches, F.lit("string"))
