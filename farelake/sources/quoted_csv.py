"""Read CSV files with quoted fields, which may contain commas and line breaks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.macros import quoted
from farelake.functions.text_types import infer_type_mask
from farelake.operators.frames import union_by_name
from farelake.session import literal_frame
from farelake.sources.csv_files import CsvFiles, ParsedFiles
from farelake.sources.csv_lines import MalformedLine
from farelake.sources.files import escape_glob
from farelake.sources.seeds import quoted_csv_options

_HEADER_SCHEMA = "column_no int, column_name string"


class QuotedCsvFiles(CsvFiles):
    """CSV files where quotes are escaped by doubling and only unquoted empty fields are null.

    Records may span lines, so each file is read by a single task; files with the same header share
    a scan. An unbalanced quote would corrupt all later records, so a malformed record fails the
    load.
    """

    def _parsed(self, columns: Mapping[str, str]) -> ParsedFiles:
        def cast_columns(scan: DataFrame) -> DataFrame:
            source_columns = {name.lower() for name in scan.columns}
            cast_exprs = [
                f"CAST({quoted(name) if name in source_columns else 'NULL'} AS {data_type}) _value_{index}"
                for index, (name, data_type) in enumerate(columns.items())
            ]
            error_exprs = [
                f"string(NULL) {name}"
                for name in ("reason", "column_name", "line_text")
            ]
            metadata_exprs = [
                "monotonically_increasing_id() _serial",
                "0 _piece",
                "true is_record",
            ]
            return scan.select(
                self._file_name(),
                *map(F.expr, metadata_exprs + error_exprs + cast_exprs),
            )

        return ParsedFiles.of(
            union_by_name(map(cast_columns, self._scans())), columns, header_lines=0
        )

    def _profile(self) -> DataFrame:
        def profile_columns(scan: DataFrame) -> DataFrame:
            fields = scan.select(F.posexplode(F.array(*map(quoted, scan.columns))))
            type_mask = F.when(F.col("col").isNotNull(), infer_type_mask(F.col("col")))
            fields_by_column = fields.groupBy(F.col("pos").alias("column_no"))
            column_names = literal_frame(
                self.spark, enumerate(scan.columns), _HEADER_SCHEMA
            )
            candidate_types = fields_by_column.agg(
                F.bit_and(type_mask).alias("fitting_types")
            )
            return column_names.join(candidate_types, "column_no", "left")

        return union_by_name(map(profile_columns, self._scans()))

    def _scans(self) -> list[DataFrame]:
        paths_by_header = defaultdict(list)
        for file in self.files:
            if not file.header_line:
                raise MalformedLine(f"{file.name} has no header")
            paths_by_header[file.header_line].append(escape_glob(file.path))
        reader = self.spark.read.options(**quoted_csv_options())
        return [reader.csv(paths) for paths in paths_by_header.values()]
