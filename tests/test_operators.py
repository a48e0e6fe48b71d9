"""Operators on small hand-built inputs, including the awkward rows: nulls,
repeats, empty input, ragged vectors and values at the 32-bit limit.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.functions.aggregator import aggregate_all, aggregate_by_key, reducer
from keyflow.functions.python import elementwise, python_filter, python_map
from keyflow.operators import aggregates as agg
from keyflow.operators import sets, vectors
from keyflow.operators.partitions import partition_sizes, split_into
from keyflow.operators.rows import below, sample, sample_by_hash
from keyflow.operators.sorting import number_sorted, sort_into_ranges, with_positions
from keyflow.sources.rows import from_rows, int_range


def ints(spark, values, name="value", parts=None):
    return from_rows(spark, [(v,) for v in values], f"{name} INT", num_partitions=parts)


def values_of(df, col="value"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is not None, v))


PAIRS = [("A", 1, "ABC", True, 0), ("B", 1, "DEF", False, 1), ("A", 1, "GHI", True, 2),
         ("A", 2, "JKL", False, 3), ("B", 3, "MNO", True, 3)]
PAIRS_SCHEMA = "key STRING, value INT, text STRING, flag BOOLEAN, segment INT"


@pytest.fixture
def pairs(spark):
    return from_rows(spark, PAIRS, PAIRS_SCHEMA)


# Bag algebra


def test_union_keeps_repeats(spark):
    u = sets.union_all(int_range(spark, 1, 3), int_range(spark, 3, 6), int_range(spark, 7, 9))
    assert u.count() == 10
    assert values_of(u).count(3) == 2


def test_intersection_is_distinct(spark):
    got = sets.intersection(ints(spark, [1, 2, 3, 3, 4, 5]), ints(spark, [3, 4, 6]))
    assert values_of(got) == [3, 4]


def test_intersection_matches_null(spark):
    got = sets.intersection(ints(spark, [None, None, 1]), ints(spark, [None, 2]))
    assert values_of(got) == [None]


def test_subtract_range(spark):
    got = sets.subtract(int_range(spark, 1, 20), int_range(spark, 1, 10))
    assert values_of(got) == list(range(11, 21))


def test_subtract_keeps_surviving_repeats_and_matches_null(spark):
    left = ints(spark, [1, 1, 2, 2, None, None])
    assert values_of(sets.subtract(left, ints(spark, [2]))) == [None, None, 1, 1]
    assert values_of(sets.subtract(left, ints(spark, [2, None]))) == [1, 1]


def test_distinct_scalars_and_records(spark):
    assert values_of(sets.distinct(ints(spark, [1, 2, 3, 2, 4]))) == [1, 2, 3, 4]
    people = from_rows(spark, [("A", None), ("B", None), ("A", None)], "name STRING, age INT",
                       defaults={"age": 0})
    assert sorted(tuple(r) for r in sets.distinct(people).collect()) == [("A", 0), ("B", 0)]


# Rows and sampling


def test_filter_below_threshold(spark):
    assert values_of(int_range(spark, 1, 100).where(below("value", 10))) == list(range(1, 10))


def test_sql_filter_binds_the_threshold(spark):
    from keyflow.operators.rows import filter_sql

    assert values_of(filter_sql(int_range(spark, 1, 100), "value < :threshold", threshold=10)) == list(range(1, 10))


def test_python_predicate_carries_its_threshold(spark):
    threshold = 10

    def predicate(values):
        return values < threshold

    assert python_filter(int_range(spark, 1, 100), predicate, "value").count() == 9


def test_python_map_matches_column_expression(spark):
    # Made-up names for the test, with outer spaces and mixed case.
    names = from_rows(spark, [("  Ann ",), ("BOB",), (None,), ("",), ("Çelik Ö",)], "name STRING")
    got = names.select(python_map(elementwise(lambda s: s.strip().lower()), "string", "name").alias("k"))
    assert sorted(values_of(got, "k"), key=str) == sorted(["ann", "bob", None, "", "çelik ö"], key=str)


def test_bernoulli_sample_size_within_bounds(spark):
    n = 20000
    kept = sample(int_range(spark, 1, n, 4), 0.5, seed=3).count()
    assert abs(kept - n / 2) <= 5 * (n * 0.25) ** 0.5


def test_sample_with_replacement_repeats_rows(spark):
    n = 20000
    drawn = sample(int_range(spark, 1, n, 4), 0.5, seed=5, with_replacement=True)
    m = drawn.count()
    assert abs(m - n / 2) <= 5 * (n / 2) ** 0.5
    assert drawn.groupBy("value").count().where("count > 1").count() > 0


def test_hash_sample_is_repeatable_and_monotone(spark):
    ids = int_range(spark, 1, 5000, name="id", dtype="bigint")
    half = {r.id for r in sample_by_hash(ids, "id", 0.5, "42").collect()}
    again = {r.id for r in sample_by_hash(ids.repartition(7), "id", 0.5, "42").collect()}
    more = {r.id for r in sample_by_hash(ids, "id", 0.8, "42").collect()}
    assert half == again and half <= more
    assert abs(len(half) - 2500) < 5 * 2500 ** 0.5


# Global aggregates


def test_reduce_sum_and_overflow(spark):
    assert agg.reduce_total(int_range(spark, 1, 3), "value").first().total == 6
    big = ints(spark, [2147483647, 1])
    assert agg.reduce_total(big, "value").first().total == 2147483648


def test_reduce_of_empty_or_null_input_fails(spark):
    with pytest.raises(Exception):
        agg.reduce_total(ints(spark, []), "value").collect()
    with pytest.raises(Exception):
        agg.reduce_total(ints(spark, [None, None]), "value").collect()


def test_fold_with_seed_per_segment(spark):
    rows = from_rows(spark, [(1, 0), (2, 1), (3, 1), (4, 2), (5, 2)], "value INT, segment INT")
    got = agg.fold_total(rows, "value", 5, segment="segment").first()
    assert (got.n_segments, got.total) == (3, 35)
    assert agg.fold_total(rows, "value", 5).first().total == 20


def test_fold_of_empty_input_is_the_seed(spark):
    assert agg.fold_total(ints(spark, []), "value", 0).first().total == 0


def test_sum_and_max_seeded(spark):
    got = agg.sum_and_max(int_range(spark, 1, 100), "value", (0, 0)).first()
    assert (got.total, got.largest) == (5050, 100)
    negative = agg.sum_and_max(ints(spark, [-3, -1]), "value", (0, 0)).first()
    assert (negative.total, negative.largest) == (-4, 0)


def test_count_by_value_of_records(spark):
    people = from_rows(spark, [("A", None), ("B", None), ("A", None)], "name STRING, age INT", defaults={"age": 0})
    got = {(r.name, r.age): r.n for r in agg.count_by_value(people, ["name", "age"]).collect()}
    assert got == {("A", 0): 2, ("B", 0): 1}


# Keyed aggregates


def test_reduce_fold_combine_group_by_key(spark, pairs):
    assert {r.key: r.total for r in agg.reduce_by_key(pairs, "key", "value").collect()} == {"A": 4, "B": 4}
    folded = {r.key: r.total for r in agg.fold_by_key(pairs, "key", "value", 5, "segment").collect()}
    assert folded == {"A": 19, "B": 14}
    combined = {r.key: (r.total, r.n_values) for r in agg.combine_sum_count(pairs, "key", "value").collect()}
    assert combined == {"A": (4, 3), "B": (4, 2)}
    grouped = {r.key: sorted(r["values"]) for r in agg.group_by_key(pairs, "key", "value").collect()}
    assert grouped == {"A": [1, 1, 2], "B": [1, 3]}
    mapped = {r.key: r.total for r in agg.group_then_reduce(pairs, "key", "value").collect()}
    assert mapped == {"A": 4, "B": 4}


def test_group_keeps_null_values_and_null_keys(spark):
    rows = from_rows(spark, [(None, 1), (None, None), ("x", None), ("x", 2), ("x", 2)], "key STRING, value INT")
    grouped = {r.key: (r.n_rows, sorted(r["values"], key=lambda v: (v is not None, v)))
               for r in agg.group_by_key(rows, "key", "value").collect()}
    assert grouped == {None: (2, [None, 1]), "x": (3, [None, 2, 2])}
    totals = {r.key: r.total for r in agg.group_then_reduce(rows, "key", "value").collect()}
    assert totals == {None: 1, "x": 4}
    only_nulls = from_rows(spark, [("y", None)], "key STRING, value INT")
    assert agg.group_then_reduce(only_nulls, "key", "value").first().total is None


def test_chunked_groups_hold_every_value_in_bounded_lists(spark):
    # Made-up rows: one hot key with repeats and nulls, a null key, a single-row key.
    rows = [("hot", v % 7 if v % 11 else None) for v in range(250)] + [(None, 1), (None, None), ("one", 5)]
    df = from_rows(spark, rows, "key STRING, value INT", num_partitions=3)
    chunks = agg.group_by_key_chunks(df, "key", "value", chunk_rows=20).collect()
    assert all(len(c["values"]) == c.n_rows <= 20 for c in chunks)
    assert len({(c.key, c.chunk) for c in chunks}) == len(chunks)
    gathered = {}
    for c in chunks:
        gathered.setdefault(c.key, []).extend(c["values"])
    expected = {}
    for k, v in rows:
        expected.setdefault(k, []).append(v)
    def order(v):
        return (v is not None, v)

    assert {k: sorted(v, key=order) for k, v in gathered.items()} == {k: sorted(v, key=order) for k, v in expected.items()}
    assert sum(1 for c in chunks if c.key == "hot") >= 13


def test_by_key_partitions(spark, pairs):
    out = split_into(agg.reduce_by_key(pairs.repartition(4), "key", "value"), 2, "key")
    assert out.rdd.getNumPartitions() == 2
    assert {r.key: r.total for r in out.collect()} == {"A": 4, "B": 4}


def test_partition_sizes_lists_empty_partitions(spark):
    sizes = partition_sizes(split_into(int_range(spark, 1, 3), 5), 5).collect()
    assert sorted(r.partition_id for r in sizes) == [0, 1, 2, 3, 4]
    assert sum(r.n_rows for r in sizes) == 3


# Caller-defined aggregators


def test_aggregator_combines_like_builtins(spark, pairs):
    merge = reducer(lambda a, b: a + b, "BIGINT")
    got = {r.key: r.value for r in aggregate_by_key(pairs.repartition(3), ["key"], "value", merge).collect()}
    assert got == {"A": 4, "B": 4}


def test_global_aggregator_on_empty_input(spark):
    merge = reducer(lambda a, b: a + b, "BIGINT")
    assert aggregate_all(ints(spark, []), "value", merge, (None,)).first().value is None
    assert aggregate_all(ints(spark, [1, None, 2], parts=3), "value", merge, (None,)).first().value == 3


# Vectors


def vecs(spark, rows):
    return from_rows(spark, [(v,) for v in rows], "vec ARRAY<INT>")


def test_vector_sum_and_fold(spark):
    v = vecs(spark, [[1, 2, 3], [4, 5, 6]])
    got = vectors.vector_sum(v, "vec").first()
    assert (got.width, got.totals) == (3, [5, 7, 9])
    assert vectors.vector_fold(v, "vec", 3).first().totals == [5, 7, 9]


def test_ragged_vectors(spark):
    v = vecs(spark, [[1, 2, 3], [4, 5], None, [2147483647, None, 1]])
    got = vectors.vector_sum(v, "vec").first()
    assert (got.width, got.totals) == (2, [2147483652, 7])
    with pytest.raises(Exception):
        vectors.vector_fold(v, "vec", 3).collect()
    assert vectors.vector_fold(v, "vec", 2).first().totals == [2147483652, 7]


def test_vector_sum_without_vectors_fails_and_fold_gives_seed(spark):
    v = vecs(spark, [None])
    with pytest.raises(Exception):
        vectors.vector_sum(v, "vec").collect()
    assert vectors.vector_fold(v, "vec", 4).first().totals == [0, 0, 0, 0]


# Joins and co-groups

LEFT = [("A", 1), ("B", 1), ("A", 2), ("C", 4)]
RIGHT = [("A", True), ("B", False), ("A", False), ("D", False)]


@pytest.fixture
def sides(spark):
    return (from_rows(spark, LEFT, "key STRING, value INT"), from_rows(spark, RIGHT, "key STRING, flag BOOLEAN"))


# Sorting


def test_sort_by_name_and_age_both_ways(spark):
    people = from_rows(spark, [("A", 10), ("A", 20), ("B", 40), ("C", 20)], "name STRING, age INT")
    by_name = with_positions(people, F.col("name").asc()).orderBy("position").collect()
    assert [r.name for r in by_name] == ["A", "A", "B", "C"]
    by_name_desc = with_positions(people, F.col("name").desc()).orderBy("position").collect()
    assert [r.name for r in by_name_desc] == ["C", "B", "A", "A"]
    by_age = with_positions(people, F.col("age").asc()).orderBy("position").collect()
    assert [r.age for r in by_age] == [10, 20, 20, 40]
    assert [r.position for r in by_age] == [1, 2, 3, 4]


def test_sort_composite_struct_key(spark):
    rows = [(("A", 1), ("A", 10)), (("B", 1), ("B", 10)), (("A", 2), ("C", 10)), (("C", 4), ("D", 10))]
    df = from_rows(spark, rows, "k STRUCT<code: STRING, n: INT>, person STRUCT<name: STRING, age: INT>")
    got = with_positions(df, F.col("k.code").asc(), F.col("k.n").asc()).orderBy("position").collect()
    assert [r.person.name for r in got] == ["A", "C", "B", "D"]


def test_positions_span_many_partitions(spark):
    values = list(range(500, 0, -1)) + [None] * 3
    df = ints(spark, values, parts=7)
    got = with_positions(df, F.col("value").asc_nulls_first()).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 504))
    assert [r.value for r in got] == [None] * 3 + list(range(1, 501))


def test_ordered_ranges(spark):
    df = ints(spark, list(range(1000)), parts=3)
    ranged = number_sorted(sort_into_ranges(df, 4, F.col("value").desc()), part="part").collect()
    assert sorted({r.part for r in ranged}) <= [0, 1, 2, 3]
    in_order = sorted(ranged, key=lambda r: r.position)
    assert [r.value for r in in_order] == list(range(999, -1, -1))
    parts = [r.part for r in in_order]
    assert parts == sorted(parts)


def test_project_and_partition_sizes_without_a_count(spark):
    from keyflow.operators.rows import project

    df = int_range(spark, 1, 6, num_partitions=3)
    doubled = project(df, value=F.col("value"), twice=F.col("value") * 2)
    assert doubled.columns == ["value", "twice"]
    assert sorted(tuple(r) for r in doubled.collect()) == [(i, 2 * i) for i in range(1, 7)]
    sizes = partition_sizes(df).collect()
    assert sum(r.n_rows for r in sizes) == 6 and len(sizes) == 3


def test_mapping_whole_group_lists_equals_the_reduce(spark, pairs):
    grouped = agg.group_by_key(pairs, "key", "value")
    mapped = agg.map_group_lists(grouped, "values", agg.list_total, "total")
    assert {r.key: r.total for r in mapped.collect()} == {"A": 4, "B": 4}
    assert mapped.columns == ["key", "n_rows", "total"]
