"""Tests for scratch storage and concurrent jobs."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.builders import Stopped
from tillhouse.runtime.concurrency import alongside, map_concurrently
from tillhouse.runtime.scratch import generate_scratch_path, staged


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with pytest.raises(Stopped), staged(spark.range(5), "numbers") as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staged_df.count() == 5
        raise Stopped
    assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert staging_dir.parent.exists()
    assert not staging_dir.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_failure_is_raised_only_after_other_jobs_complete(spark):
    completed = []

    def run_job(seconds: float) -> None:
        if not seconds:
            raise Stopped
        time.sleep(seconds)
        completed.append(seconds)

    with pytest.raises(Stopped), alongside(spark, run_job, 0.4):
        map_concurrently(spark, run_job, [0, 0.2])
    assert sorted(completed) == [0.2, 0.4]
