"""Tests that intermediate results use the shared folder and jobs clean up only their own data."""

from types import SimpleNamespace

import pytest

from tamiz import TamizError
from tamiz.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)
from tamiz.warehouse.sandbox import new_sandbox


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_folder_setting():
    configured_session = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(TamizError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session("yarn", {}))


def test_local_session_reuses_default_shared_folder():
    local_session = make_stub_session("local[2]", {})
    assert shared_folder(local_session) == shared_folder(local_session)


def test_scratch_scope_cleans_up_only_its_own_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tamiz.scratch.shared_folder", lambda _: str(tmp_path))
    outer_scope_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        materialize(spark.range(5))
        assert len(list(tmp_path.iterdir())) == 2
        raise InterruptedError
    assert len(list(tmp_path.iterdir())) == 1
    assert outer_scope_df.count() == 3


def test_sandbox_database_is_dropped_on_scope_exit(spark):
    with scratch_scope(spark):
        database = new_sandbox(spark).database
        assert spark.catalog.databaseExists(database)
    assert not spark.catalog.databaseExists(database)
