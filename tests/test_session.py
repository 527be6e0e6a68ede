from types import SimpleNamespace

import pytest

from cutline.session import broadcast_if_small, new_scratch_dir, get_shared_dir, staged
from tests.compare import get_physical_plan


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_dir(spark, "a") != new_scratch_dir(spark, "a")
    assert all(
        checkpoint_dir in path
        for path in staged(spark.range(3), "numbers").inputFiles()
    )


def test_local_session_sets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("max_rows", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_row_limit(spark, max_rows, join):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(5), max_rows), "id"
    )
    assert join in get_physical_plan(joined_df) and joined_df.count() == 5
