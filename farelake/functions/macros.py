"""Reusable expressions as SQL strings.

A persistent view must be defined in SQL, so the expressions used by the staging views are
defined here once as strings. DataFrame code uses them through `F.expr` or `selectExpr`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

DEFAULT_LABEL = "EMPTY"

# Labels for the payment, rate and store-and-forward codes, from the trip data dictionary.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
FLAG_LABELS = {
    "Y": "store and forward trip",
    "N": "not a store and forward trip",
}


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | None) -> str:
    """Format `value` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def format_properties(properties: Mapping[str, str]) -> str:
    """Format table options or properties as DDL key-value pairs."""
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )


def format_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def format_column_definitions(fields: Iterable[StructField]) -> str:
    """Format struct fields as DDL column definitions. All columns are nullable."""
    return format_schema_ddl(
        {field.name: field.dataType.simpleString() for field in fields}
    )


def safe_int(expression: str, source_type: str = "string") -> str:
    """Return SQL that casts to a 64-bit integer, yielding null if the cast fails.

    Strings must consist of an optional sign and ASCII digits, ignoring surrounding whitespace.
    Fractional numbers are rounded to the nearest integer.
    """
    if source_type == "string":
        integer_pattern = sql_literal(r"\A\s*[+-]?[0-9]+\s*\z")
        return f"CASE WHEN {expression} RLIKE {integer_pattern} THEN try_cast({expression} AS BIGINT) END"
    if source_type.startswith(("double", "float", "decimal")):
        return f"try_cast(round({expression}) AS BIGINT)"
    return f"try_cast({expression} AS BIGINT)"


def decode(
    expression: str,
    labels: Mapping[str | int, str],
    default: str | None = DEFAULT_LABEL,
) -> str:
    """Return SQL that maps a code to its label, or to `default` if it is null or unmapped."""
    if not labels:
        return f"CAST({sql_literal(default)} AS STRING)"
    when_clauses = " ".join(
        f"WHEN {sql_literal(code)} THEN {sql_literal(label)}"
        for code, label in labels.items()
    )
    return f"CASE {expression} {when_clauses} ELSE {sql_literal(default)} END"


def surrogate_key(*expressions: str) -> str:
    """Return SQL for a deterministic, non-null surrogate key over codes and timestamps."""
    parts = ", ".join(
        f"coalesce(CAST({part} AS STRING), '<null>')" for part in expressions
    )
    return f"md5(concat_ws('-', {parts}))"


def register_sql_functions(spark: SparkSession) -> None:
    """Register the macros as temporary SQL functions. Spark inlines them, so they add no overhead.

    The functions are `decode_code(code, map(code, label, ...), default)`, `safe_int(text)`,
    `payment_label(code)`, `rate_label(code)` and `flag_label(code)`.
    """
    definitions = {
        "decode_code(code STRING, labels MAP<STRING, STRING>, fallback STRING) RETURNS STRING": (
            "coalesce(try_element_at(labels, code), fallback)"
        ),
        "safe_int(code STRING) RETURNS BIGINT": safe_int("code"),
        "payment_label(code BIGINT) RETURNS STRING": decode("code", PAYMENT_LABELS),
        "rate_label(code BIGINT) RETURNS STRING": decode("code", RATE_LABELS),
        "flag_label(code STRING) RETURNS STRING": decode("code", FLAG_LABELS),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
