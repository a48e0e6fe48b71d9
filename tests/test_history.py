"""Running columns over split keys, and jobs that are checked by plain Python or by their laws."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from conftest import canonical, data_dir
from keyflow.functions import aggregator
from keyflow.functions.columns import name_key
from keyflow.operators import aggregates
from keyflow.operators.running import running_by_key
from keyflow.plans import history, keyed, relations, texts_vectors, upkeep
from keyflow.plans.keyed import TOP_VALUES
from keyflow.plans.persons import normalize_names
from keyflow.sources.tables import keyed_flags, keyed_texts, keyed_values, load_table


def test_running_columns_continue_over_ranges(spark):
    rows = [("hot" if i % 4 else None, i, i % 7 if i % 5 else None) for i in range(4_000)]
    df = spark.createDataFrame(rows, "key STRING, at INT, value INT").repartition(5)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the small ranges apart
    try:
        got = running_by_key(df, "key", ["at"], {"n": F.lit(1), "total": F.col("value")}, {"last": F.col("value")}).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    state, expected = {}, []
    for key, at, value in rows:
        n, total, last = state.get(key, (0, 0, None))
        state[key] = (n + 1, total + (value or 0), last if value is None else value)
        expected.append((key, at, value, *state[key]))
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_running_columns_of_no_rows(spark):
    df = spark.createDataFrame([], "key STRING, at INT, value INT")
    assert running_by_key(df, "key", ["at"], {"total": F.col("value")}).collect() == []


def test_merging_the_same_rows_again_changes_nothing(spark):
    rows = keyed_values(spark, data_dir("odd"))
    once = history.merge_latest(rows.where(F.lit(False)), rows)
    again = history.merge_latest(once, rows)
    assert {r.change for r in again.collect()} == {"kept"}
    assert again.drop("change").exceptAll(once.drop("change")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_word_count_equals_plain_python(spark, folder):
    n, n_texts = Counter(), Counter()
    for row in keyed_texts(spark, data_dir(folder)).collect():
        words = regex.findall(r"\P{White_Space}+", (row.text or "").lower())
        n.update(words)
        n_texts.update(set(words))
    got = {r.word: (r.n, r.n_texts) for r in texts_vectors.word_count(spark, data_dir(folder)).collect()}
    assert got == {word: (n[word], n_texts[word]) for word in n}


def test_copartitioned_tables(spark, tmp_path):
    root, out = data_dir("odd"), f"{tmp_path}/tables"
    got = {(r.origin, r.part): (r.n_rows, r.n_keys)
           for r in relations.copartition_keyed_tables_job(spark, root, parts=5, out=out).collect()}
    assert len(got) == 20
    tables = {"values": keyed_values(spark, root), "texts": keyed_texts(spark, root), "flags": keyed_flags(spark, root)}
    parts_of_key = {}
    for origin, table in tables.items():
        assert sum(got[origin, p][0] for p in range(5)) == table.count()
        assert sum(got[origin, p][1] for p in range(5)) == table.select("key").distinct().count()
        stored = spark.read.parquet(f"{out}/{origin}")
        assert stored.select(*table.columns).exceptAll(table).isEmpty()
        for row in stored.select("key", "part").distinct().collect():
            parts_of_key.setdefault(row.key, set()).add(row.part)
    assert all(len(parts) == 1 for parts in parts_of_key.values())
    assert all(got["all", p][0] == sum(got[origin, p][0] for origin in tables) for p in range(5))
    assert sum(got["all", p][1] for p in range(5)) == len(parts_of_key)


def test_name_keys_ignore_every_kind_of_outer_white_space(spark):
    names = ["　Ann Lee\xa0", " \tann lee\r\n", " ", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name STRING").select(name_key("name")).collect()]
    assert got == ["ann lee", "ann lee", "", None]
    assert [None if n is None else normalize_names(pd.Series([n]))[0] for n in names] == got


def test_aggregator_passes_states_on_when_it_holds_many_keys(spark, monkeypatch):
    monkeypatch.setattr(aggregator, "KEYS_HELD", 10)
    monkeypatch.setattr(aggregator, "ROWS_A_BATCH", 7)
    rows = spark.range(3_000).select((F.col("id") % 50).alias("key"), F.col("id").cast("int").alias("value")).coalesce(1)
    got = aggregator.aggregate_by_key(rows, ["key"], "value", replace(TOP_VALUES, partial=None)).collect()
    assert sorted(map(tuple, got)) == [(key, [2_950 + key, 2_900 + key, 2_850 + key]) for key in range(50)]


def test_vector_sums_read_their_table_once(spark):
    plan = texts_vectors.vector_sum(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_keyed_operators_deliver_the_parts_asked_for(spark):
    root = data_dir("odd")
    found = {n: by_key_operators(spark, root, n) for n in (1, 3)}
    assert {key: row[1:] for key, row in found[1].items()} == {key: row[1:] for key, row in found[3].items()}
    assert {row[0] for row in found[3].values()} == {0, 1, 2} and {row[0] for row in found[1].values()} == {0}
    folds = {r.key: (r.n_segments, r.total) for r in aggregates.fold_by_key(keyed_values(spark, root), "key", "value", 5, "segment").collect()}
    sums = {r.key: (r.n_values, r.total) for r in aggregates.combine_sum_count(keyed_values(spark, root), "key", "value").collect()}
    rows = {r.key: r.n_rows for r in aggregates.count_by_key(keyed_values(spark, root), "key").collect()}
    for key in rows:
        assert found[3]["fold", key][1:] == folds[key] and found[3]["combine", key][1:] == sums[key]
        assert found[3]["group", key][1:] == (rows[key], sums[key][1])


def by_key_operators(spark, root, n_parts):
    rows = keyed.by_key_operators_in_parts(spark, root, n_parts).collect()
    found = {(r.operator, r.key): (r.part, r.n, r.total) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tables_are_stored_under_the_preferred_keys(spark, tmp_path):
    root = data_dir("sf0.001")
    preferred = {r.key: r.preferred_key for r in upkeep.unify_key_spellings_job(spark, root, out=str(tmp_path / "unified")).collect()}
    assert any(key != other for key, other in preferred.items())
    for name in ("keyed_values", "keyed_texts", "keyed_flags"):
        before, after = load_table(spark, root, name), spark.read.parquet(str(tmp_path / "unified" / name))
        at = before.columns.index("key")
        expected = [(*r[:at], preferred[r.key], *r[at + 1:]) for r in before.collect()]
        assert after.columns == before.columns and canonical(after.collect()) == canonical(expected)
