"""Restore the sort order of a clustered table after appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.macros import quoted, format_schema_ddl
from farelake.session import literal_frame
from farelake.tables.table import Table


def recluster(table: Table) -> DataFrame:
    """Re-sort only the partitions that have received more than one write.

    Each write is sorted individually, so only these partitions can have overlapping files.
    They are identified from the catalog, so no other partitions are read. Returns each partition
    with its previous `load_count` and whether it was `rewritten`. A second run is a no-op.
    """
    layout = table.recover().layout()
    if not layout.cluster_by:
        raise ValueError(f"{table.sql_name} is not clustered")
    df = table.read()
    load_counts = {
        partition: len(writes)
        for partition, writes in table.writes_by_partition().items()
    }
    partitions_to_rewrite = [
        partition for partition, count in load_counts.items() if count > 1
    ]
    if layout.partition_by:
        table.rewrite(
            df.filter(layout.selects(partitions_to_rewrite)), partitions_to_rewrite
        )
    elif partitions_to_rewrite:
        table.replace(df, layout)

    schema = format_schema_ddl(
        dict.fromkeys(layout.partition_by, "string") | {"load_count": "int"}
    )
    report = literal_frame(
        table.spark, [(*values, n) for values, n in load_counts.items()], schema
    )
    partition_columns = [
        F.col(quoted(name)).cast(df.schema[name].dataType)
        for name in layout.partition_by
    ]
    return report.select(
        *partition_columns, "load_count", (F.col("load_count") > 1).alias("rewritten")
    )
