"""Snapshot tables and partition-by-partition tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T
from pricetide.sources import store as store_module
from pricetide.sources.store import PartitionedTable, TableStore

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("part", T.IntegerType())])


def test_snapshots_commit_and_keep_schema(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.create_if_absent("t", SCHEMA)
    assert not store.create_if_absent("t", SCHEMA)
    assert store.read("t").count() == 0
    store.commit("t", spark.createDataFrame([(1, 1)], SCHEMA), {"batch": 7})
    store.append("t", spark.createDataFrame([(2, 1)], SCHEMA))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    assert store.meta("t")["batch"] == 7


def test_commit_replaces_only_given_partitions(spark):
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="parts-"), "part", SCHEMA)
    assert (table.read().count(), table.meta(), table.exists()) == (0, {}, False)
    table.commit({"last": 1}, spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None)], SCHEMA))
    table.commit({"last": 2}, spark.createDataFrame([(20, 2), (21, 2)], SCHEMA))
    table.commit({"last": 3})
    assert {(r.k, r.part) for r in table.read().collect()} == {(1, 1), (3, 3), (4, None), (20, 2), (21, 2)}
    assert table.meta() == {"last": 3}


def test_rows_without_manifest_are_not_read(spark, monkeypatch):
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="parts-"), "part", SCHEMA)
    table.commit({"last": 1}, spark.createDataFrame([(1, 1)], SCHEMA))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store_module, "write_text", stop)
        table.commit({"last": 2}, spark.createDataFrame([(2, 1)], SCHEMA))
    assert ([r.k for r in table.read().collect()], table.meta()) == ([1], {"last": 1})
    table.commit({"last": 2}, spark.createDataFrame([(3, 1)], SCHEMA))
    assert ([r.k for r in table.read().collect()], table.meta()) == ([3], {"last": 2})
