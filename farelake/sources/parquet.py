"""Read Parquet files with schema drift as a single table."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from farelake.functions.macros import quoted
from farelake.operators.frames import union_by_name
from farelake.session import literal_frame
from farelake.sources.files import escape_glob, list_files, resolve_filesystem


def read_with_merged_schema(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read all matching files into one DataFrame, merging their schemas.

    Column names are matched case-insensitively and lowercased, and missing columns are null.
    Spark's built-in schema merging fails on type conflicts; here mixed integers widen to long,
    mixed numeric types to double and anything else to string. Footers are read on the executors,
    and files with the same schema share a scan. Partition columns are not inferred from paths.
    """
    paths_df = literal_frame(
        spark, [(path,) for path in list_files(spark, patterns)], "path string"
    )
    paths_by_schema = defaultdict(list)
    schema_ids = paths_df.mapInArrow(_identify_schemas, "path string, id string")
    for path, schema_id in schema_ids.collect():
        paths_by_schema[schema_id].append(escape_glob(path))
    if not paths_by_schema:
        raise FileNotFoundError(f"no file matches {list(patterns)}")

    scans = [spark.read.parquet(*paths) for paths in paths_by_schema.values()]
    column_types = defaultdict(set)
    for scan in scans:
        for field in scan.schema:
            column_types[field.name.lower()].add(field.dataType)
    return union_by_name(
        scan.select(
            *[
                F.col(quoted(name))
                .cast(_widest_type(column_types[name.lower()]))
                .alias(name.lower())
                for name in scan.columns
            ]
        )
        for scan in scans
    )


def register_parquet_view(
    spark: SparkSession, name: str, patterns: Sequence[str]
) -> DataFrame:
    """Register the matching files as the temporary view `name`, without copying them."""
    read_with_merged_schema(spark, patterns).createOrReplaceTempView(name)
    return spark.table(name)


def _widest_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if all(isinstance(data_type, NumericType) for data_type in types):
        return DoubleType()
    return StringType()


def _identify_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema_ids = []
        for path in batch["path"].to_pylist():
            filesystem, fs_path = resolve_filesystem(path)
            schema = pq.read_metadata(fs_path, filesystem=filesystem).schema
            columns = [(c.path, c.physical_type, str(c.logical_type)) for c in schema]
            schema_ids.append(hashlib.sha256(repr(columns).encode()).hexdigest())
        yield pa.record_batch(
            {"path": batch["path"], "id": pa.array(schema_ids, pa.string())}
        )
