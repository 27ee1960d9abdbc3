import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import farelake
from farelake.cli import COMMANDS, build_parser
from farelake.feeds import GREEN, YELLOW
from tests.support import write_lines, write_month


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "source"
    write_month(folder, GREEN, "2020-01", 1, 2, "bad")
    write_month(folder, YELLOW, "2020-01", 4, ending=".csv.gz")
    return folder


def write_zones(folder, *ids):
    lines = [f'{n},"East","Zone {n}","Boro Zone"' for n in ids]
    return write_lines(
        folder / "zones.csv", "LocationID,Borough,Zone,service_zone", *lines
    )


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_explains_itself(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.name, "--help"])
    assert "--namespace" in capsys.readouterr().out


def test_a_new_process_resumes_from_the_stored_marks(tmp_path):
    """Each run starts its own session, with the metastore embedded in its working directory."""
    for page_no, records in enumerate(
        [[{"Trip_Dropoff_DateTime": "2009-06-20 10:00:00"}], []], 1
    ):
        write_lines(tmp_path / f"{page_no}.json", json.dumps(records))
    command = [
        "load-api-incremental",
        "--source",
        f"file://{tmp_path}/{{page_no}}.json",
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(farelake.__file__).parents[1])}
    for status in ("loaded", "nothing_new"):
        finished = subprocess.run(
            [sys.executable, "-m", "farelake", *command],
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=300,
            check=True,
        )
        assert f"|1      |{status}" in finished.stdout
