from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.runtime import (
    MAX_ROWS_PER_TASK,
    run_concurrently,
    fits_broadcast,
    materialize,
    get_shared_folder,
    short_lived_stages,
    task_count,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_stages_deletes_only_files_materialized_in_scope(spark):
    retained_df = materialize(spark.range(5))
    with short_lived_stages():
        temp_files = materialize(spark.range(5)).inputFiles()
    assert not any(Path(file.removeprefix("file://")).exists() for file in temp_files)
    assert temp_files and retained_df.count() == 5


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_small_dataframes_fit_broadcast(spark):
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(10**9))


def test_task_count_scales_with_row_count(spark):
    assert task_count(spark, 0) == 1
    assert task_count(spark, 10**12) == 10**12 // MAX_ROWS_PER_TASK


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
