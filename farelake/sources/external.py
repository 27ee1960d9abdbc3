"""External tables over glob patterns that persist across sessions and pick up new files.

The catalog holds one external table per base directory of the patterns, plus a view that filters
to the matching files. No data is copied, and the file listing is refreshed in each session.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.functions.macros import sql_literal, quoted, format_schema_ddl
from farelake.session import qualify_path
from farelake.sources.csv_files import CsvFiles
from farelake.sources.csv_lines import field_value
from farelake.sources.parquet import read_with_merged_schema
from farelake.tables.warehouse import Warehouse

FORMATS = ("csv", "parquet")

_FILE_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_WILDCARDS = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")", ",": "|"}
# Matches an escaped character, character class, wildcard or alternation token, or any other character.
_GLOB_PART = re.compile(
    r"\\(?P<escaped>.)|(?P<set>\[[^\]]+\])|(?P<wildcard>[*?{}]|,(?=[^{]*\}))|."
)


def define_external_table(
    warehouse: Warehouse,
    name: str,
    patterns: Sequence[str],
    file_format: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create the view `name` over files that match a pattern or are under a matching directory.

    If `columns` is omitted, the schema is inferred from the existing files. CSV lines are split on
    every comma and mapped to columns using each file's header. CSV rows get a `filename` column,
    and malformed lines are skipped.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file format must be one of {FORMATS}")
    spark = warehouse.spark
    if file_format == "csv":
        columns = columns or CsvFiles.matching(spark, patterns).infer_columns()
        metadata_sql = f"{_FILE_PATH_EXPR} AS path, _metadata.file_block_start AS start"
        lines_sql = _register_matching_files(
            warehouse, name, patterns, "text", "value string", f"value, {metadata_sql}"
        )
        return warehouse.create_view(name, _csv_records_sql(lines_sql, columns))
    schema = format_schema_ddl(
        columns or dict(read_with_merged_schema(spark, patterns).dtypes)
    )
    return warehouse.create_view(
        name,
        _register_matching_files(warehouse, name, patterns, "parquet", schema, "*"),
    )


def _register_matching_files(
    warehouse: Warehouse,
    name: str,
    patterns: Sequence[str],
    file_format: str,
    schema: str,
    projection: str,
) -> str:
    """Register an external table per base directory and return a query over the matching files."""
    regexes_by_dir = defaultdict(list)
    for pattern in patterns:
        qualified_pattern = qualify_path(warehouse.spark, pattern)
        base_dir = re.match(r"[^*?\[{\\]*(?=/|\Z)", qualified_pattern)[0]
        regexes_by_dir[base_dir].append(
            _GLOB_PART.sub(
                _glob_part_to_regex, re.sub(r"^\w+:(//[^/]*)?", "", qualified_pattern)
            )
        )
    scans = []
    for index, (base_dir, regexes) in enumerate(regexes_by_dir.items()):
        table_name = f"{name}___files{index}"
        options = {"recursiveFileLookup": "true"}
        warehouse.register_external(
            table_name, base_dir, StructType.fromDDL(schema), (), file_format, options
        )
        path_regex = sql_literal(rf"^\w+:(?://[^/]*)?(?:{'|'.join(regexes)})(?:/|$)")
        qualified_table = warehouse.sql_name(table_name)
        scans.append(
            f"SELECT {projection} FROM {qualified_table} WHERE {_FILE_PATH_EXPR} RLIKE {path_regex}"
        )
    return " UNION ALL ".join(scans)


def _glob_part_to_regex(part: re.Match) -> str:
    if part["wildcard"]:
        return _WILDCARDS[part[0]]
    if part["set"]:
        return part[0].replace("[!", "[^")
    return re.escape(part["escaped"] or part[0])


def _csv_records_sql(lines_sql: str, columns: Mapping[str, str]) -> str:
    """Build a query that parses the well-formed CSV lines into typed columns.

    Lines are not numbered, so any line identical to its file's header is dropped as a header.
    """
    field_aliases = {name: f"field_{index}" for index, name in enumerate(columns)}
    value_exprs = {
        name: field_value(field_aliases[name], data_type)
        for name, data_type in columns.items()
    }
    positions_sql = ", ".join(
        f"int(array_position(names, {sql_literal(name)})) - 1" for name in columns
    )
    field_exprs = (
        f"get(parts, places[{index}]) AS {alias}"
        for index, alias in enumerate(field_aliases.values())
    )
    type_checks = (
        f"(nullif({field_aliases[name]}, '') IS NULL OR {value_exprs[name]} IS NOT NULL)"
        for name in columns
    )
    return f"""
        WITH lines AS ({lines_sql}), headers AS (
            SELECT path, header, size(names) AS width, array({positions_sql}) AS places
            FROM (
                SELECT path, first(value) AS header, split(lower(first(value)), ',') AS names
                FROM lines WHERE start = 0 GROUP BY path
            )
        ), fields AS (
            SELECT /*+ BROADCAST(headers) */ path, {", ".join(field_exprs)}
            FROM (FROM lines LATERAL VIEW explode(array(split(value, ','))) AS parts)
            JOIN headers USING (path)
            WHERE value NOT IN ('', header) AND size(parts) = width
        )
        SELECT substring_index(path, '/', -1) AS filename,
               {", ".join(f"{value} AS {quoted(name)}" for name, value in value_exprs.items())}
        FROM fields WHERE {" AND ".join(type_checks)}"""
