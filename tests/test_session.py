from types import SimpleNamespace

import pytest

from finloom.session import (
    materialize,
    get_shared_dir,
    ensure_min_partitions,
    get_task_slots,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def test_checkpoints_and_scratch_tables_use_configured_dir(spark, warehouse):
    assert materialize(spark.range(3)).count() == 3
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in spark.sparkContext.getCheckpointDir()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in warehouse.folder.path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_ensure_min_partitions_repartitions_only_below_minimum(spark):
    partitioned_df = spark.range(100, numPartitions=50)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert ensure_min_partitions(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == get_task_slots(spark)
