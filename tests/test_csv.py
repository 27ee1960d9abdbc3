"""The malformed lines in this module are synthetic test data."""

import pytest
from farelake.sources.external import FORMATS, define_external_table
from tests.support import collect_sorted_rows, write_lines

COLUMNS = {"id": "bigint", "at": "timestamp_ntz", "fare": "double", "note": "string"}


@pytest.mark.parametrize("file_format", FORMATS)
def test_external_table_discovers_new_files_across_sessions(
    frame, warehouse, tmp_path, file_format
):
    source_dir = tmp_path / "a+b c"

    def write_source_files(*years):
        for year in years:
            if file_format == "csv":
                write_lines(
                    source_dir / f"t_{year}-01.csv.gz",
                    "note,ID",
                    f",{year}",
                    ",x",
                    "",
                    "1",
                )
            else:
                frame("id bigint", (year,)).write.parquet(
                    str(source_dir / f"t_{year}-01")
                )

    write_source_files(2019, 2021)
    globs = ("t_2019-*", "t_20[12]0-*", "t_2019-01*", "t_{1,2}?22*", "none*")
    patterns = [str(source_dir / glob) for glob in globs]
    columns = COLUMNS if file_format == "csv" else None
    external_df = define_external_table(warehouse, "e", patterns, file_format, columns)
    assert collect_sorted_rows(external_df, "id") == [(2019,)]
    write_source_files(2020, 2022, 2030)
    new_session_df = warehouse.spark.newSession().sql(
        f"SELECT id FROM {warehouse.sql_name('e')}"
    )
    assert (
        collect_sorted_rows(new_session_df)
        == collect_sorted_rows(warehouse.read("e"), "id")
        == [(2019,), (2020,), (2022,)]
    )
