from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from farelake.session import (
    materialized,
    run_concurrently,
    scratch_scope,
    shared_folder,
)
from tests.support import InjectedFailure, collect_sorted_rows


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = make_session_without_checkpoint_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(session) == "hdfs:///shared"

    materialized_df = materialized(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        Path(shared_folder(spark)).name in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(shared_folder(make_session_without_checkpoint_dir("local[2]"))).is_dir()


def test_scratch_scope_deletes_intermediate_results_unless_retained(spark):
    with scratch_scope() as retain:
        (temp_df,) = run_concurrently(spark, [lambda: materialized(spark.range(3))])
        retained_df = retain(temp_df)
    assert retained_df.count() == 3
    assert not any(Path(urlparse(uri).path).exists() for uri in temp_df.inputFiles())


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []

    def fail():
        raise InjectedFailure

    with pytest.raises(InjectedFailure):
        run_concurrently(spark, [fail, lambda: results.append(spark.range(5).count())])
    assert results == [5]
