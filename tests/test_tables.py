"""Tests for atomic table commits and scratch directories on shared storage."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from claimstrata.operators.frames import create_local_frame
from claimstrata.sources.scratch import ScratchFolder, scratch_scope, get_scratch_root
from claimstrata.sources.tables import Partitioning, TableSpec
from tests.support import physical_plan, collect_sorted

SPEC = TableSpec(
    "demo", "pairs", {"id": "string", "value": "int"}, stamps=("at",), key=("id",)
)


@pytest.fixture
def pairs(spark):
    return lambda **values: create_local_frame(
        spark, list(values.items()), "id string, value bigint"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


def test_missing_table_raises_and_new_table_is_empty(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create().read().dtypes == list(SPEC.types.items())
    assert table.read().isEmpty()


def test_create_rejects_schema_mismatch(warehouse, table):
    table.create()
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table(replace(SPEC, columns={"id": "string"})).create()


def test_table_can_be_overwritten_from_its_own_snapshot(table, pairs):
    table.append(pairs(a=1))
    table.append(pairs(b=2))
    snapshot_df = table.content()
    table.replace(snapshot_df.selectExpr("id", "value * 10 AS value"))
    assert collect_sorted(table.content()) == [("a", 10), ("b", 20)]
    assert collect_sorted(snapshot_df) == [("a", 1), ("b", 2)]
    unused_dirs = {Path(path).name for path in table.unused_paths()}
    assert unused_dirs == {"_commit=1", "_commit=2"}
    assert collect_sorted(table.read(at=1), "id") == [
        ("a",)
    ] and not table.unused_paths(keeping=[2])


def test_merges_apply_in_order_and_survive_compaction(table, pairs):
    table.replace(pairs(a=1, b=2, c=3))
    unchanged_row = table.read().filter("id = 'c'").first()
    table.merge(pairs(a=4), removing=pairs(a=0, b=0))
    table.append(pairs(b=5))
    table.merge(pairs(a=6), removing=pairs(a=0))
    assert collect_sorted(table.content()) == [("a", 6), ("b", 5), ("c", 3)]
    table.merge(pairs(d=7), removing=pairs(b=0))
    assert collect_sorted(table.changed_keys(since=4)) == [("b",), ("d",)]
    table.compact()
    assert "Join" not in physical_plan(table.read())
    assert collect_sorted(table.content()) == [("a", 6), ("c", 3), ("d", 7)]
    assert table.read().filter("id = 'c'").first() == unchanged_row


def test_merges_and_compaction_skip_unaffected_partitions(warehouse, pairs):
    partition_options = {
        "extra_columns": {"tens": "int"},
        "partition_by": Partitioning("tens", "value div 10"),
    }
    table = warehouse.table(replace(SPEC, **partition_options))
    table.replace(pairs(a=1, b=2, c=11, d=None), "first", sources={"origin": 3})
    original_files = table.read(partitions={"1"}).inputFiles()
    table.merge(pairs(a=21), removing=table.read().filter("id = 'a'"))
    assert "Join" not in physical_plan(table.read(partitions={"1", None}))
    table.compact()
    assert table.read(partitions={"1"}).inputFiles() == original_files
    assert table.labels()[0] == "first" and table.snapshot().sources == {"origin": 3}
    table.merge(pairs(), removing=pairs(d=0, b=0).select("id"))
    assert collect_sorted(table.content()) == [("a", 21), ("c", 11)]


def test_labelled_writes_are_idempotent(table, pairs):
    for value in (1, 2):
        table.append(pairs(a=value), "batch-0")
        table.merge(pairs(b=value), pairs(b=0), "batch-1")
    assert collect_sorted(table.content()) == [("a", 1), ("b", 1)]


def test_failed_writes_are_not_committed(table, pairs):
    def fail_audit(df):
        raise RuntimeError(f"{df.count()} bad rows")

    table.replace(pairs(a=1))
    with pytest.raises(RuntimeError, match="2 bad rows"):
        table.replace(pairs(x=1, y=2), audit=fail_audit)
    with pytest.raises(PySparkException):
        table.merge(
            pairs(x=1), removing=pairs(a=0).selectExpr("raise_error('lost') AS id")
        )
    table.append(pairs(b=2))
    assert collect_sorted(table.content()) == [("a", 1), ("b", 2)]


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = ScratchFolder(spark)
    with scratch_scope():
        scoped_dir = ScratchFolder(spark)
        assert (
            scoped_dir.path.startswith(get_scratch_root(spark)) and scoped_dir.exists()
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///shared"
