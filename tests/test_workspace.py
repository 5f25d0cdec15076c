from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import as_if_huge, to_multiset, collect_tuples
from wreckon import workspace
from wreckon.filesystem import exists
from wreckon.plans import analyses, linkage, revisions


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = workspace.materialize(spark.range(3, numPartitions=1))
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        Path(workspace.shared_folder(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_clean_up_preserves_dirs_from_other_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "_made_folders", set())
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "wreckon-of-another-run").mkdir()
    materialized_file = workspace.materialize(spark.range(1)).inputFiles()[0]
    workspace.clean_up(spark)
    assert not exists(spark, materialized_file)
    assert [path.name for path in tmp_path.iterdir()] == ["wreckon-of-another-run"]


def test_temporary_shared_dir_is_deleted_and_replaced(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_made_folders", set())
    sc = spark.sparkContext
    unconfigured_session = SimpleNamespace(conf={}, sparkContext=sc)
    original_checkpoint_dir = sc.getCheckpointDir()
    sc.setCheckpointDir(None)
    try:
        shared_dirs = set()
        for _ in range(2):
            shared_dirs.add(workspace.shared_folder(unconfigured_session))
            assert workspace.checkpoint(spark.range(3)).count() == 3
            workspace.clean_up(spark)
        assert [exists(spark, shared_dir) for shared_dir in shared_dirs] == [
            False,
            False,
        ]
    finally:
        sc.setCheckpointDir(original_checkpoint_dir)


@pytest.mark.parametrize(
    "job",
    [
        analyses.no_property_damage_units,
        linkage.linked_crash_groups,
        revisions.unit_field_changes,
    ],
)
def test_result_is_recomputed_after_shuffle_output_loss(spark, awkward_dir, job):
    with as_if_huge(spark):
        result_df = job(spark, awkward_dir)
        expected = to_multiset(result_df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert to_multiset(result_df) == expected
