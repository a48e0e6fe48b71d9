"""Property tests: operators on random small bags, with nulls and repeats,
against the same operation written out in plain Python.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import aggregates as agg
from keyflow.operators import sets
from keyflow.operators.sorting import with_positions
from keyflow.sources.rows import from_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.integers(-3, 6)), max_size=25)
keys = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "é", "ж"]))
pairs = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(-5, 5))), max_size=30)


def nulls_first(v):
    return (v is not None, v)


def bag(spark, vals, parts=3):
    return from_rows(spark, [(v,) for v in vals], "value INT", num_partitions=parts)


@SETTINGS
@given(left=values, right=values)
def test_subtract_and_intersection(spark, left, right):
    got = sorted((r.value for r in sets.subtract(bag(spark, left), bag(spark, right)).collect()), key=nulls_first)
    assert got == sorted((v for v in left if v not in right), key=nulls_first)
    salted = sets.subtract(bag(spark, left), bag(spark, right), on=["value"], hot_share=0.2, slices=3).collect()
    assert sorted((r.value for r in salted), key=nulls_first) == got
    common = sorted((r.value for r in sets.intersection(bag(spark, left), bag(spark, right)).collect()),
                    key=nulls_first)
    assert common == sorted(set(left) & set(right), key=nulls_first)


@SETTINGS
@given(rows=pairs, chunk=st.integers(1, 4))
def test_reductions_and_chunks_agree_with_python(spark, rows, chunk):
    df = from_rows(spark, rows, "key STRING, value INT", num_partitions=3)
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)

    def total(vs):
        present = [v for v in vs if v is not None]
        return sum(present) if present else None

    assert {r.key: r.total for r in agg.reduce_by_key(df, "key", "value").collect()} == \
        {k: total(vs) for k, vs in groups.items()}
    assert {r.key: r.total for r in agg.group_then_reduce(df, "key", "value", slice_rows=2).collect()} == \
        {k: total(vs) for k, vs in groups.items()}
    gathered = {}
    for c in agg.group_by_key_chunks(df, "key", "value", chunk_rows=chunk).collect():
        assert len(c["values"]) <= chunk
        gathered.setdefault(c.key, []).extend(c["values"])
    assert {k: sorted(v, key=nulls_first) for k, v in gathered.items()} == \
        {k: sorted(v, key=nulls_first) for k, v in groups.items()}


@SETTINGS
@given(vals=values, parts=st.integers(1, 5), descending=st.booleans())
def test_positions_follow_a_python_sort(spark, vals, parts, descending):
    df = from_rows(spark, [(v, i) for i, v in enumerate(vals)], "value INT, id INT", num_partitions=parts)
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_first()
    got = [r.value for r in with_positions(df, order, F.col("id")).orderBy("position").collect()]
    present = sorted((v for v in vals if v is not None), reverse=descending)
    nulls = [None] * (len(vals) - len(present))
    assert got == (present + nulls if descending else nulls + present)
