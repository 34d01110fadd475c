"""Tests for the location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from backspool.sources import parquet
from backspool.sources.scratch import materialize, scratch_root, scratch_scope


def session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        scratch_root(session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared/backspool-app"
    )


def test_scratch_root_falls_back_to_local_dir_only_in_local_mode():
    assert Path(scratch_root(session("local[2]", {}))).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(session("yarn", {}))


def test_metrics_are_computed_from_files_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(parquet, "METRICS_TIMEOUT_SECONDS", 0)
    assert materialize(spark.range(4), "numbers", {"total": "sum(id)"}).metrics == {
        "n_rows": 4,
        "total": 6,
    }


def test_scratch_scope_removes_only_its_own_tables(spark):
    with scratch_scope(spark):
        outer_table = materialize(spark.range(3), "outer")
        with scratch_scope(spark):
            inner_table = materialize(spark.range(3), "inner")
        assert not Path(inner_table.path).exists()
        assert outer_table.read().count() == outer_table.n_rows == 3
    assert not Path(outer_table.path).exists()
