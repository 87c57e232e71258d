import shutil
from types import SimpleNamespace

import pytest

from reelmart.paths import SharedPath
from reelmart.schemas import STORE_TABLES
from reelmart.scratch import materialize, scratch_scope, get_checkpoint_dir
from reelmart.session import run_concurrently
from reelmart.sources.store import Store


def test_new_store_has_empty_tables_with_expected_schemas(spark, tmp_path):
    store = Store(spark, tmp_path / "new store").set_up()
    for name, schema in STORE_TABLES.items():
        assert (store[name].schema, store[name].count()) == (schema, 0)


def test_open_and_set_up_raise_on_missing_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tmp_path / "missing")
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "store").set_up(
            adopt={"movies": str(tmp_path / "missing")}
        )
    assert list(tmp_path.iterdir()) == []


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = SharedPath(spark, materialize(spark.range(3)).inputFiles()[0])
        assert str(scoped_path).startswith(
            str(SharedPath(spark, get_checkpoint_dir(spark)))
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_concurrent_jobs_inherit_scratch_scope_and_propagate_errors(spark):
    with scratch_scope(spark):
        value, df = run_concurrently(
            spark, lambda: 1, lambda: materialize(spark.range(3))
        )
        scoped_path = SharedPath(spark, df.inputFiles()[0])
    assert (value, scoped_path.exists()) == (1, False)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///checkpoints"
