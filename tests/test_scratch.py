"""Tests for the storage location and cleanup of materialized intermediate results."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from stallbook.scratch import materialize, scratch_scope, get_shared_folder
from stallbook.session import (
    HASH_JOIN_SETTINGS,
    PLAN_SETTINGS,
    configure_session,
    clone_session,
    run_concurrently,
)
from stallbook.sources.files import HadoopFileSystem


def test_scratch_scope_removes_only_its_own_files(spark):
    fs = HadoopFileSystem(spark)
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert fs.absolute(scoped_file).startswith(
            fs.absolute(get_shared_folder(spark))
        )
    assert not fs.exists(scoped_file)
    assert unscoped_df.count() == materialize(unscoped_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_user_config_is_not_overridden(spark):
    session = clone_session(spark)
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    assert (configure_session(session).conf.get(key), spark.conf.get(key)) == (
        "false",
        PLAN_SETTINGS[key],
    )


@pytest.mark.parametrize(("needed_mb", "is_allowed"), [(1, True), (10**6, False)])
def test_hash_joins_are_enabled_only_with_enough_memory(
    spark, monkeypatch, needed_mb, is_allowed
):
    monkeypatch.setattr("stallbook.session.HASH_JOIN_TASK_MB", needed_mb)
    session = clone_session(spark)
    for key in HASH_JOIN_SETTINGS:
        session.conf.unset(key)
    assert (
        HASH_JOIN_SETTINGS.items() <= configure_session(session).conf.getAll.items()
    ) == is_allowed


def test_scratch_scope_propagates_to_concurrent_actions(spark):
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()[0]]
        )
    assert not HadoopFileSystem(spark).exists(scoped_file)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [spark.range(count).count for count in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
