"""Readers, in-program datasets and the shared output folder."""

from __future__ import annotations

import pytest

from conftest import data_dir
from keyflow.sources.rows import from_rows, int_range
from keyflow.sources.storage import materialize, new_output_dir, shared_root, write_table
from keyflow.sources.tables import SCHEMAS, load_table


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_tables_load_with_declared_schema(spark, name):
    df = load_table(spark, data_dir("sf0.001"), name)
    declared = spark.createDataFrame([], SCHEMAS[name]).schema
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in declared]
    assert df.count() > 0


def test_from_rows_fills_defaults_and_slices(spark):
    people = from_rows(spark, [("A", None), ("B", 7)], "name STRING, age INT", defaults={"age": 0}, num_partitions=3)
    assert sorted(tuple(r) for r in people.collect()) == [("A", 0), ("B", 7)]
    assert people.rdd.getNumPartitions() == 3
    empty = from_rows(spark, [], "value INT")
    assert empty.count() == 0 and empty.columns == ["value"]


def test_int_range_includes_both_ends(spark):
    r = int_range(spark, 1, 100, num_partitions=4)
    assert r.count() == 100 and r.rdd.getNumPartitions() == 4
    assert [x.value for x in r.orderBy("value").collect()][::99] == [1, 100]


def test_outputs_go_to_fresh_folders_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_write_table_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "t")
    stored = write_table(int_range(spark, 1, 5), path)
    assert stored.count() == 5
    with pytest.raises(Exception):
        write_table(int_range(spark, 1, 5), path)


def test_materialize_keeps_rows_and_partitions(spark):
    df = int_range(spark, 1, 50).repartition(5)
    cut = materialize(df)
    assert cut.rdd.getNumPartitions() == 5 and cut.count() == 50
