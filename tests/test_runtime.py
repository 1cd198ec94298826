import threading
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tabulab.models.training import sum_over_partitions
from tabulab.operators.quantiles import summarize
from tabulab.runtime import (
    CHECKPOINT_DIR_CONF,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
    stage,
)


def test_scratch_paths_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF)
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert b"ReliableCheckpointRDD" in stage(spark.range(3)).rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_raises_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_results_are_correct_when_tasks_retry_after_emitting_rows(spark, many_ranges):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    flaky_df = spark.range(1001, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    summary = summarize(flaky_df, "id").first()
    assert (summary.n, summary["median"]) == (1001, 500)
    assert sum_over_partitions(
        flaky_df, lambda batches: [sum(map(len, batches))]
    ).tolist() == [1001]


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action():
        barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "analytics")
    assert run_concurrently(spark, [action, action]) == ["analytics"] * 2
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])
