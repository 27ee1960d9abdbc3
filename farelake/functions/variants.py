"""Strictly typed access to JSON stored in Spark's variant type.

Variant casts coerce between JSON types, so "25" can be read as a number and 25 as a string.
These expressions check the JSON type first and return null on a mismatch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.text_types import parse_text
from farelake.operators.frames import with_column_computed_once

K = TypeVar("K")

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def with_parsed_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null unless the entire string is strict JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the string is
    wrapped in an array whose second element, a checksum of the string, must parse unchanged.
    """
    checksum = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), checksum, F.lit("]"))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "string") == checksum
    value = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
    return with_column_computed_once(
        with_column_computed_once(df, "_sealed", wrapped), output_col, value
    ).drop("_sealed")


def get_at_path(value: Column, keys: Iterable[str]) -> Column:
    """Return the value at a path of exactly matched object keys, or null if it is missing."""
    for key in keys:
        if re.fullmatch(r"[\w ()-]+", key, re.ASCII):
            value = F.try_variant_get(value, f"$['{key}']", "variant")
        else:
            value = F.try_element_at(value.try_cast("map<string,variant>"), F.lit(key))
    return value


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object, without inspecting its fields."""
    return value.try_cast("struct<_:variant>").isNotNull()


@dataclass(frozen=True)
class JsonValue:
    """A variant unpacked into its type name and string representation.

    Inspecting a variant is expensive, so `unpack_variants` does it once per value. All properties
    and methods here are cheap expressions over the two resulting columns.
    """

    type_name: Column
    text: Column

    @property
    def is_string(self) -> Column:
        """Whether the value is a JSON string."""
        return self.type_name == "STRING"

    @property
    def is_boolean(self) -> Column:
        """Whether the value is a JSON boolean."""
        return self.type_name == "BOOLEAN"

    @property
    def is_number(self) -> Column:
        """Whether the value is a JSON number."""
        return self.type_name.isin(*_NUMBER_TYPES)

    @property
    def is_scalar(self) -> Column:
        """Whether the value is a string, a number or a boolean."""
        return self.type_name.isin("STRING", "BOOLEAN", *_NUMBER_TYPES)

    @property
    def has_members(self) -> Column:
        """Whether the value is a non-empty object or array."""
        return ~self.is_scalar & ~self.text.isin("[]", "{}")

    @property
    def is_rounded_as_double(self) -> Column:
        """Whether casting the value to double loses precision. Up to 15 digits are always safe."""

        def extract_significant_digits(text: Column) -> Column:
            return F.regexp_replace(
                F.regexp_replace(text, "[-.]|[eE].*", ""), "^0+|0+$", ""
            )

        round_tripped = self.text.try_cast("double").cast("string")
        return F.when(
            F.length(self.text) > 15,
            extract_significant_digits(self.text)
            != extract_significant_digits(round_tripped),
        )

    def typed(self, data_type: str) -> Column:
        """Return the value as `data_type` if its JSON type matches, otherwise null.

        'bigint' requires a whole number, and 'timestamp' requires a UTC timestamp string.
        """
        match data_type:
            case "string" | "timestamp":
                return F.when(self.is_string, parse_text(self.text, data_type))
            case "boolean":
                return F.when(self.is_boolean, self.text == "true")
            case "double":
                return F.when(self.is_number, self.text.try_cast("double"))
            case "bigint":
                # Whole numbers render without a decimal point unless the input had an exponent.
                number = self.text.try_cast("double")
                return F.when(
                    self.type_name.isin("BIGINT", "DECIMAL") & ~self.text.contains("."),
                    self.text.try_cast("bigint"),
                ).when(
                    (self.type_name == "DOUBLE") & (number % 1 == 0),
                    number.try_cast("bigint"),
                )
        raise ValueError(f"JSON values cannot be read as {data_type}")

    def promoted(self, data_type: str) -> Column:
        """Like `typed`, but also coerce strings to `data_type` and any scalar to a string."""
        if data_type == "string":
            return F.when(self.is_scalar, self.text)
        if data_type == "timestamp":
            return self.typed(data_type)
        parsed = parse_text(self.text, data_type)
        return F.when(self.is_string, parsed).otherwise(self.typed(data_type))


def unpack_variants(
    df: DataFrame, variants: Mapping[K, Column]
) -> tuple[DataFrame, dict[K, JsonValue]]:
    """Unpack variants, returning `df` with helper columns and a `JsonValue` for each variant."""
    helper_cols, json_values = {}, {}
    for index, (key, value) in enumerate(variants.items()):
        type_col = f"_type_{index}"
        text_col = f"_text_{index}"
        helper_cols[type_col] = F.substring_index(F.schema_of_variant(value), "(", 1)
        helper_cols[text_col] = value.cast("string")
        json_values[key] = JsonValue(F.col(type_col), F.col(text_col))
    return df.withColumns(helper_cols), json_values


def select_typed(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    fields: Mapping[str, tuple[Column, str]],
) -> DataFrame:
    """Select `passthrough_cols` plus a strictly typed column for each variant in `fields`."""
    df, json_values = unpack_variants(
        df, {name: value for name, (value, _) in fields.items()}
    )
    typed_cols = [
        json_values[name].typed(data_type).alias(name)
        for name, (_, data_type) in fields.items()
    ]
    return df.select(*passthrough_cols, *typed_cols)
