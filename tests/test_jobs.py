"""Jobs whose output is random or physical (samples, partitions, ordered
ranges) are checked by their laws; failure cases and query plans too.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import canonical, data_dir
from keyflow.operators import aggregates as agg
from keyflow.operators import sets
from keyflow.plans import bags, jobs, keyed, persons, relations, sorts
from keyflow.sources.tables import keyed_values, numbers


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_sample_half_job_bounds(spark, root):
    kept = jobs.sample_half_job(spark, root, seed=1)
    src = numbers(spark, root)
    n, k = src.count(), kept.count()
    assert abs(k - n / 2) <= 2.5 * n ** 0.5
    assert kept.select("number_id").distinct().count() == k
    assert sets.subtract(kept, src).count() == 0
    for bag in [r.bag for r in src.groupBy("bag").count().where("count >= 400").collect()]:
        nb = src.where(F.col("bag") == bag).count()
        kb = kept.where(F.col("bag") == bag).count()
        assert abs(kb - nb / 2) <= 2.5 * nb ** 0.5


def test_sample_with_replacement_bounds(spark, root):
    drawn = bags.sample_with_replacement(spark, root)
    n = numbers(spark, root).count()
    assert abs(drawn.count() - n / 2) <= 5 * (n / 2) ** 0.5


def test_estimated_total_within_error(spark, root):
    kv = keyed_values(spark, root)
    exact = kv.agg(F.sum("value").alias("t"), F.sum(F.col("value").cast("double") ** 2).alias("q"),
                   F.count(F.lit(1)).alias("n")).first()
    got = keyed.estimated_total_from_sample(spark, root).first()
    f = 0.01
    assert abs(got.estimate - exact.t) <= 5 * (exact.q * (1 - f) / f) ** 0.5
    assert abs(got.sample_rows - f * exact.n) <= 5 * (f * exact.n) ** 0.5


def test_partition_sizes_laws(spark, root):
    sizes = keyed.partition_sizes(spark, root, 4).collect()
    assert sorted(r.partition_id for r in sizes) == [0, 1, 2, 3]
    assert all(r.n_rows >= 0 for r in sizes)
    assert sum(r.n_rows for r in sizes) == keyed_values(spark, root).count()


def test_reduce_by_key_partitions(spark, root):
    out = keyed.reduce_by_key_partitions(spark, root, 2)
    assert out.rdd.getNumPartitions() == 2
    assert canonical(out.collect()) == canonical(keyed.reduce_by_key(spark, root).collect())


def test_descending_ranges(spark, root):
    out = sorts.sort_by_key_descending_ranges(spark, root, 8).collect()
    assert len(out) == keyed_values(spark, root).count()
    assert {r.part for r in out} <= set(range(8))
    ordered = sorted(out, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(out) + 1))
    parts = [r.part for r in ordered]
    assert parts == sorted(parts)
    keys = [r.key for r in ordered]
    source = [r.key for r in keyed_values(spark, root).select("key").collect()]
    non_null = sorted((k for k in source if k is not None), reverse=True)
    assert keys == non_null + [None] * (len(source) - len(non_null))


def test_chunked_groups_equal_whole_groups(spark, root):
    chunks = keyed.group_by_key_chunks(spark, root, chunk_rows=50).collect()
    assert all(len(c["values"]) == c.n_rows <= 50 for c in chunks)
    gathered = {}
    for c in chunks:
        gathered.setdefault(c.key, []).extend(c["values"])
    whole = {r.key: list(r["values"]) for r in keyed.group_by_key(spark, root).collect()}

    def order(v):
        return (v is not None, v)

    assert {k: sorted(v, key=order) for k, v in gathered.items()} == whole


def test_empty_selection_folds_to_seed_and_reduce_fails(spark, root):
    empty = bags.empty_fold_and_reduce(spark, root, bag="none").first()
    assert (empty.n_rows, empty.fold_total) == (0, 0)
    with pytest.raises(Exception):
        bags.reduce_bag(spark, root, bag="none").collect()
    first = bags.empty_fold_and_reduce(spark, root, bag="first").first()
    assert bags.reduce_bag(spark, root, bag="first").first().total == first.fold_total


def test_threshold_parameter(spark, root):
    low = bags.threshold_filter_count_job(spark, root, 10).first()
    high = bags.threshold_filter_count_job(spark, root, 1000).first()
    assert low.held_count == low.supplied_count == high.held_count
    assert high.supplied_count >= low.supplied_count
    assert bags.filter_below_parameter(spark, root, 10).count() == low.held_count


def test_results_do_not_depend_on_partitioning(spark, root):
    kv = keyed_values(spark, root)
    base = canonical(agg.reduce_by_key(kv, "key", "value").collect())
    for n in (1, 2, 7):
        assert canonical(agg.reduce_by_key(kv.repartition(n), "key", "value").collect()) == base
    assert canonical(agg.group_then_reduce(kv.repartition(3), "key", "value").collect()) == base


def test_python_and_column_paths_agree(spark, root):
    by_udf = keyed.udf_predicate_filter(spark, root)
    by_column = keyed_values(spark, root).where(F.col("value").between(-100, 100)).select("row_id", "key", "value")
    assert canonical(by_udf.collect()) == canonical(by_column.collect())
    stats = canonical(keyed.udaf_key_stats(spark, root).collect())
    kv = keyed_values(spark, root)
    builtin = kv.groupBy("key").agg(F.count("value").alias("n_values"), F.sum("value").alias("total"),
                                    F.min("value").alias("smallest"), F.max("value").alias("largest"))
    assert stats == canonical(builtin.collect())


def test_written_outputs_read_back(spark, root, tmp_path):
    out = str(tmp_path / "clean")
    clean = jobs.dedupe_replayed_rows(spark, root, out=out)
    assert spark.read.parquet(out).count() == clean.count() == keyed_values(spark, root).distinct().count()


# Plans


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similar_names_are_never_sent_to_all_tasks(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Ana"), (2, "Anna"), (3, "ana "), (4, "Eva")], "person_id BIGINT, name STRING")
    rows.selectExpr("*", "1 AS age", "timestamp_ntz'2026-01-01' AS updated_at").write.parquet(str(tmp_path / "persons.parquet"))
    found = persons.similar_person_names(spark, str(tmp_path))
    assert [tuple(row) for row in found.collect()] == [("ana", "anna", 2, 1)]
    assert "Broadcast" not in plan_of(found)


def test_keyed_aggregate_combines_before_the_shuffle(spark):
    plan = plan_of(keyed.reduce_by_key(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan and "Exchange hashpartitioning" in plan


def test_column_paths_have_no_python(spark):
    root = data_dir("sf0.001")
    for job in (keyed.reduce_by_key, relations.join_inner, bags.subtract_bag_values, relations.cogroup_three_flat):
        plan = plan_of(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_three_way_cogroup_is_one_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(relations.cogroup_three_flat(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job,exchanges", [(relations.join_right_outer, 2), (relations.join_full_outer, 2), (keyed.group_then_map_sum, 2)])
def test_outer_joins_and_mapped_groups_shuffle_as_little_as_an_inner_join(spark, job, exchanges):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plan = plan_of(job(spark, data_dir("sf0.001")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("Exchange hashpartitioning") == exchanges


def test_chunks_cut_a_value_that_repeats(spark):
    # Made-up rows: all are equal, so no hash of their columns can tell them apart.
    rows = spark.range(5_000).select(F.lit("hot").alias("key"), F.lit(7).alias("value"))
    chunks = agg.group_by_key_chunks(rows, "key", "value", 100).collect()
    assert sum(c.n_rows for c in chunks) == 5_000 and max(c.n_rows for c in chunks) <= 100 and len(chunks) < 150


def test_scan_reads_only_needed_columns_with_pushed_filter(spark):
    plan = plan_of(bags.filter_below_parameter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(value), LessThan(value,10)]" in plan
    assert "ReadSchema: struct<number_id:bigint,bag:string,value:int>" in plan


def test_flag_totals_never_build_pairs(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(relations.flagged_value_totals(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Both sides are aggregated to one row per key before they are joined.
    assert plan.count("partial_count") == 2


def test_command_line_runs_a_job_with_parameters(spark, tmp_path):
    from keyflow.__main__ import main

    out = str(tmp_path / "below")
    main(["bags.threshold_filter_count_job", data_dir("sf0.001"), out, "--param", "threshold=25"])
    row = spark.read.parquet(out).first()
    expected = bags.threshold_filter_count_job(spark, data_dir("sf0.001"), 25).first()
    assert tuple(row) == tuple(expected) and row.threshold == 25


def test_vectorised_start_equals_row_by_row_fold(spark, root):
    from dataclasses import replace

    from keyflow.functions.aggregator import aggregate_all, aggregate_by_key
    from keyflow.plans.bags import GLOBAL_STATS
    from keyflow.plans.keyed import VALUE_STATS

    kv = keyed_values(spark, root).repartition(3)
    fast = aggregate_by_key(kv, ["key"], "value", VALUE_STATS)
    slow = aggregate_by_key(kv, ["key"], "value", replace(VALUE_STATS, partial=None))
    assert canonical(fast.collect()) == canonical(slow.collect())
    nums = numbers(spark, root).repartition(3)
    empty = (0, 0, None, None, None, None)
    assert canonical(aggregate_all(nums, "value", GLOBAL_STATS, empty).collect()) == \
        canonical(aggregate_all(nums, "value", replace(GLOBAL_STATS, partial=None), empty).collect())


def test_cogroup_chunks_reassemble_the_flat_cogroup(spark, root):
    pieces = relations.cogroup_chunks(spark, root, chunk_rows=40).collect()
    assert all(c.n_rows <= 40 and len(c["values"]) + len(c.texts) + len(c.flags) == c.n_rows for c in pieces)
    gathered = {}
    for c in pieces:
        lists = gathered.setdefault(c.key, ([], [], []))
        lists[0].extend(c["values"])
        lists[1].extend(c.texts)
        lists[2].extend(c.flags)

    def order(v):
        return (v is not None, v)

    flat = {r.key: (list(r["values"]), list(r.texts), list(r.flags))
            for r in relations.cogroup_three_flat(spark, root).collect()}
    assert {k: tuple(sorted(x, key=order) for x in v) for k, v in gathered.items()} == \
        {k: tuple(sorted(x, key=order) for x in v) for k, v in flat.items()}


def test_vectorised_longest_text_equals_the_merge(spark, root):
    from dataclasses import replace

    from keyflow.functions.aggregator import aggregate_by_key, reducer
    from keyflow.plans.texts_vectors import longer_text, longest_per_key
    from keyflow.sources.tables import keyed_texts

    plain = reducer(longer_text, "STRING")
    texts = keyed_texts(spark, root).repartition(3)
    fast = aggregate_by_key(texts, ["key"], "text", replace(plain, partial=longest_per_key))
    slow = aggregate_by_key(texts, ["key"], "text", plain)
    assert canonical(fast.collect()) == canonical(slow.collect())


def test_command_line_lists_every_job(capsys):
    from keyflow.__main__ import available_jobs, main

    jobs = dict(available_jobs())
    assert "keyed.reduce_by_key" in jobs and "sorts.sort_showcase_job" in jobs
    main(["--list"])
    assert "relations.join_full_outer" in capsys.readouterr().out
