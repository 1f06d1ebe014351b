"""Tests for scratch storage, temporary session settings and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from plyworks.runtime.folders import exists
from plyworks.runtime.session import configured, run_concurrently
from plyworks.runtime.workspace import (
    CHECKPOINT_SETTING,
    IterationState,
    materialize,
    get_checkpoint_dir,
)


def make_stub_session(master: str, **settings: str) -> SimpleNamespace:
    """Build a minimal SparkSession stub for resolving the checkpoint directory."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_is_required_unless_session_is_local():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", **{CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_dir(make_stub_session("local[4]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_checkpoint_dir(make_stub_session(master))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(get_checkpoint_dir(spark) in file for file in files)


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    superseded_files = first_df.inputFiles()
    second_df = state.advance(first_df.selectExpr("id + 1 AS id"))
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
    assert superseded_files and not any(
        exists(spark, file) for file in superseded_files
    )


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.plyworks.crowdedRows": "5"}
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(InterruptedError), configured(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_other_concurrent_actions_complete_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
