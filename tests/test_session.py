"""Check that intermediate results are written to the cluster's shared directory."""

from __future__ import annotations

import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from flowsieve.session import (
    CHECKPOINT_DIR,
    cached,
    checkpoint,
    new_workspace_path,
    shared_folder,
    ship_package,
)


def test_checkpoints_and_workspaces_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(new_workspace_path(spark)).parent == checkpoint_dir


def test_cluster_session_does_not_fall_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(cluster_session)


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        raise KeyError
    assert not df.is_cached


def test_package_is_shipped_to_executors_once_via_shared_directory(spark):
    for _ in range(2):
        ship_package(spark)
    (archive,) = Path(spark.conf.get(CHECKPOINT_DIR)).glob("*.zip")
    assert "flowsieve/session.py" in zipfile.ZipFile(archive).namelist()
    assert [
        file for file in spark.sparkContext.listFiles if file.endswith(archive.name)
    ]
