"""Delete rows and rename columns in a stored table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.tables.table import Table


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows matching `condition`. As in SQL, rows where it evaluates to null are kept.

    Only partitions containing a matching row are rewritten, and those left empty are dropped.
    """
    layout = table.recover().layout()
    df = table.read()
    deleted_df = df.filter(condition)
    retained_df = df.filter(~F.coalesce(condition, F.lit(False)))
    if layout.partition_by:
        affected_partitions = layout.partitions_of(deleted_df)
        table.rewrite(
            retained_df.filter(layout.selects(affected_partitions)), affected_partitions
        )
    elif not deleted_df.isEmpty():
        table.replace(retained_df, layout)


def rename_columns(table: Table, renames: Mapping[str, str]) -> None:
    """Rename columns, preserving column order and the table layout, including for later appends.

    A derived column named after its source, such as a timestamp's day, is renamed with it.
    Unknown columns and name collisions raise `ValueError`. Parquet resolves columns by name, so
    the table is rewritten; an interrupted rewrite leaves the original intact.
    """
    layout = table.recover().layout()
    df = table.read()
    if unknown_columns := renames.keys() - df.columns:
        raise ValueError(
            f"{table.sql_name} has no columns named {sorted(unknown_columns)}"
        )
    derived_renames = {
        name: renames[source] + name.removeprefix(source)
        for name, _, (source, *_) in layout.derived
        if source in renames and name.startswith(f"{source}_")
    }
    renames = {**derived_renames, **renames}
    new_columns = [renames.get(name, name) for name in df.columns]
    if len({name.lower() for name in new_columns}) < len(new_columns):
        raise ValueError(f"the new names would clash: {new_columns}")
    table.replace(df.toDF(*new_columns), layout.renamed(renames))
