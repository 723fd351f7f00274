"""Tests for the generic operators against Spark's single-task built-ins and brute-force implementations."""

import itertools
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    reference_page_rank,
    get_final_plan,
    create_df,
    collect_tuples,
)
from wardlens.operators import graphs, itemsets
from wardlens.operators.graphs import connected_components, page_rank
from wardlens.operators.itemsets import WIDE_BASKET, frequent_itemsets, frequent_pairs
from wardlens.operators.joins import null_safe_join, filter_by_ids, with_group_minimum
from wardlens.operators.ordered import sort_within_groups
from wardlens.operators.percentiles import (
    interpolated_percentile,
    lower,
    compute_percentiles,
)
from wardlens.operators.ranking import (
    ntile_for_position,
    with_ntile,
    get_latest_per_key,
    with_pareto_shares,
    with_global_rank,
    top_per_group,
)
from wardlens.sources.scratch import get_shared_folder


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return a skewed DataFrame where key 1, the null key and value 0 each occur in about a third of the rows."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice([1, None, rng.randrange(2, 3000)]),
            rng.choice([None, "é", "z", rng.choice("abcdef")]),
            rng.choice([0, rng.randrange(-50, 50), rng.randrange(10**6)]),
        )
        for row_id in rng.sample(range(10**6), 30_000)
    ]
    path = str(tmp_path_factory.mktemp("skewed") / "rows")
    create_df(spark, "id long, key long, label string, value long", rows).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.mark.parametrize("keys", [["key"], [], ["key", "label"]])
def test_sliced_windows_match_builtin_windows(skewed, keys):
    groups = sort_within_groups(skewed, keys, ["label", "id"])
    assert groups.cut_groups is not None
    sliced = (
        groups.lead(after="id")
        .lag(before="id")
        .accumulate(sum="value")
        .number_runs("run", F.col("value") > 0)
    )

    window = Window.partitionBy(*keys).orderBy("label", "id")
    run_end_flag = (F.col("value") > 0).cast("long")
    expected = skewed.select(
        "*",
        F.lead("id").over(window),
        F.lag("id").over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.sum(run_end_flag).over(window) - run_end_flag + 1,
    )
    assert collect_multiset(sliced.rows) == collect_multiset(expected)


def test_slice_boundaries_inside_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamp_col = F.expr(
        "TIMESTAMP_NTZ '2025-03-09 01:30' + id * INTERVAL 1.000001 SECOND"
    )
    df = spark.range(7200).withColumn("at", timestamp_col)
    actual = (
        sort_within_groups(df, [], ["at"]).lead(after="id").rows.select("id", "after")
    )
    assert sorted(collect_tuples(actual)) == list(
        itertools.pairwise([*range(7200), None])
    )


def test_slice_boundaries_are_deterministic(skewed):
    first, second = (
        sort_within_groups(skewed, ["key"], ["id"]).sliced for _ in range(2)
    )
    assert first.exceptAll(second).count() == 0


def test_skewed_groups_are_split_across_partitions(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = sort_within_groups(skewed, ["key"], ["id"]).lead(after="id").rows
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_tuples(
            df.select(F.spark_partition_id(), "after")
        )
    )
    assert max(partition_sizes.values()) < 0.12 * partition_sizes.total()


def test_small_groups_use_unsliced_window_with_one_shuffle(skewed):
    groups = sort_within_groups(skewed.filter("key > 1"), ["key"], ["id"])
    assert groups.cut_groups is None
    assert (
        get_final_plan(groups.lead(after="id").accumulate(sum="value").rows).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("buckets", [1, 3, 4, 7])
def test_ntile_for_position_matches_builtin_ntile(spark, buckets):
    df = create_df(
        spark,
        "size long, position long",
        [(n, i) for n in range(1, 40) for i in range(1, n + 1)],
    )
    ntile = F.ntile(buckets).over(Window.partitionBy("size").orderBy("position"))
    assert all(
        a == b
        for a, b in collect_tuples(
            df.select(
                ntile_for_position(F.col("position"), F.col("size"), buckets), ntile
            )
        )
    )


def test_ntile_splits_tied_values_across_buckets(skewed):
    expected = skewed.withColumn(
        "bucket", F.ntile(7).over(Window.orderBy("value", "id"))
    )
    assert collect_multiset(
        with_ntile(skewed, "value", "id", 7, "bucket")
    ) == collect_multiset(expected)


def test_global_rank_handles_many_tied_values(skewed):
    global_window = Window.partitionBy()
    expected = skewed.select(
        "*",
        F.rank().over(Window.orderBy(F.desc("value"))),
        F.sum("value").over(Window.orderBy(F.desc("value"), "id")),
        F.row_number().over(Window.orderBy("value", "id")),
        F.count("*").over(global_window),
        F.sum("value").over(global_window),
    )
    assert collect_multiset(
        with_global_rank(skewed, "value", "id")
    ) == collect_multiset(expected)


def test_pareto_shares_accumulate_to_100_on_large_input(skewed):
    curve = with_pareto_shares(
        skewed.filter("value > 0").select("id", "value"), "id", "value"
    ).orderBy(F.desc("value"), "id")
    _, values, _, shares = zip(*collect_tuples(curve))
    assert shares == pytest.approx(100 * np.cumsum(values) / sum(values), abs=0.0501)
    assert shares[-1] == 100


def test_top_per_group_keeps_ties_and_prunes_before_shuffle(spark):
    df = create_df(
        spark,
        "key string, score int",
        [("a", 3), ("a", 2), ("a", 2), ("a", 1), (None, 0)],
    )
    top_df = top_per_group(df, ["key"], "score", 2, "rank")
    assert collect_multiset(top_df) == collect_multiset(
        [("a", 3, 1), ("a", 2, 2), ("a", 2, 2), (None, 0, 1)]
    )
    assert "Partial" in get_final_plan(top_df)


def test_latest_per_key_removes_exact_duplicates(spark):
    df = create_df(
        spark,
        "key int, major int, minor int",
        [(1, 1, 9), (1, 2, 0), (1, 2, 0), (2, 0, 1), (2, 0, 2)],
    )
    assert collect_multiset(
        get_latest_per_key(df, ["key"], ["major", "minor"])
    ) == collect_multiset([(1, 2, 0), (2, 0, 2)])


def test_join_with_aggregate_uses_skew_join(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined)
    assert joined.count() == skewed.count()


def test_group_minimum(skewed):
    expected = skewed.withColumn("least", F.min("id").over(Window.partitionBy("key")))
    assert collect_multiset(
        with_group_minimum(skewed, ["key"], "id", "least")
    ) == collect_multiset(expected)


@pytest.mark.parametrize("fraction", [0, 0.25, 0.5, 0.9, 1])
def test_percentiles_match_numpy(spark, fraction):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-3, 12) for _ in range(size)] for size in range(1, 25)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    actual = compute_percentiles(
        create_df(spark, "key int, x long", rows),
        ["key"],
        "x",
        interpolated_percentile(fraction),
        lower(fraction),
    )
    actual = {key: stats for key, *stats in collect_tuples(actual)}
    assert actual.pop(0) == [1, None, None]
    for key, (row_count, interpolated_value, lower_value) in actual.items():
        assert row_count == key + 1
        assert float(interpolated_value) == pytest.approx(
            np.quantile(groups[key], fraction)
        )
        assert lower_value == np.quantile(groups[key], fraction, method="lower")


def test_connected_components_of_long_chains_hubs_and_cycles(spark):
    rng = random.Random(9)
    shuffled_nodes = rng.sample(range(1000, 1150), 150)
    components = [
        list(range(100)),
        shuffled_nodes,
        [7000, *range(5000, 5500)],
        [-3, -2, -1],
    ]
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *((7000, n) for n in range(5000, 5500)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (9999, 9999)]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert collect_multiset(
        connected_components(create_df(spark, "src long, dst long", edges))
    ) == collect_multiset(expected)


def test_page_rank_with_closed_cycle_dangling_node_and_isolated_node(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 3, 1), (3, 1, 1), (4, 0, 2)]
    nodes_df = spark.range(6).toDF("node")
    ranks = page_rank(
        nodes_df,
        create_df(spark, "src long, dst long, weight long", edges),
        damping=0.5,
    ).orderBy("node")
    _, weights_in, weights_out, scores = zip(*collect_tuples(ranks))
    assert (weights_in, weights_out) == ((2, 4, 1, 1, 0, 0), (4, 1, 0, 1, 2, 0))
    assert scores == pytest.approx(reference_page_rank(range(6), edges, 0.5), abs=1e-9)


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        "basket long, item long",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )


def test_frequent_pairs_include_pairs_only_in_wide_baskets(spark):
    rng = random.Random(11)
    baskets = [sorted(rng.sample(range(30), rng.randrange(6))) for _ in range(300)]
    baskets += [
        sorted(rng.sample(range(2 * WIDE_BASKET), WIDE_BASKET + 60 + extra))
        for extra in range(5)
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert collect_multiset(
        frequent_pairs(create_basket_items_df(spark, baskets), 3)
    ) == collect_multiset(expected)


def test_frequent_itemsets_of_all_sizes_match_brute_force(spark):
    rng = random.Random(13)
    baskets = [sorted(rng.sample(range(12), rng.randrange(7))) for _ in range(200)] + [
        [1, 3, 5, 7, 9]
    ] * 4
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 7)
        for itemset in itertools.combinations(items, size)
    )
    actual = collect_tuples(
        frequent_itemsets(create_basket_items_df(spark, baskets), 4)
    )
    assert sorted(actual) == sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 4
    )


def count_scratch_tables(spark):
    return len(list(Path(urlparse(get_shared_folder(spark)).path).glob("scratch-*")))


def test_wide_basket_is_repartitioned_and_intermediate_tables_are_deleted(
    spark, monkeypatch
):
    baskets = [list(range(300)), *([item, item + 1, item + 2] for item in range(298))]
    partition_counts = []
    original_spread = itemsets._spread
    initial_table_count = count_scratch_tables(spark)

    def spy_on_spread(df):
        repartitioned_df = original_spread(df)
        partition_counts.append(
            repartitioned_df.filter(F.size("items") == 300)
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
        return repartitioned_df

    monkeypatch.setattr(itemsets, "_spread", spy_on_spread)
    actual = collect_tuples(
        frequent_itemsets(create_basket_items_df(spark, baskets), 2)
    )
    assert Counter(len(items) for items, _ in actual) == {2: 299 + 298, 3: 298}
    assert (
        partition_counts == [8, 8, 8]
        and count_scratch_tables(spark) - initial_table_count == 4
    )


def test_page_rank_shuffles_edges_once_and_keeps_one_scratch_table(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = [
        *((0, node, node) for node in range(1, 30)),
        *((node, node // 2, 1) for node in range(1, 30)),
    ]
    plans = []
    original_received = graphs._received
    initial_table_count = count_scratch_tables(spark)
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 4)
    monkeypatch.setattr(
        graphs,
        "_received",
        lambda *args: plans.append(get_final_plan(original_received(*args)))
        or original_received(*args),
    )
    nodes_df = spark.range(30).toDF("node")
    edges_df = create_df(spark, "src long, dst long, weight long", edges)
    ranks = page_rank(nodes_df, edges_df, damping=0.2, tolerance=1e-3).orderBy("node")
    assert [row.score for row in ranks.collect()] == pytest.approx(
        reference_page_rank(range(30), edges, 0.2), abs=1e-3
    )
    assert count_scratch_tables(spark) - initial_table_count == 1
    join_to_scan_fragments = [
        plan.split("Join")[1].split("InMemoryTableScan")[0] for plan in plans
    ]
    assert len(plans) > 1 and not any(
        "Exchange" in fragment for fragment in join_to_scan_fragments
    )


def test_id_filter_is_pushed_down_to_scan(spark, skewed):
    id_rows = [
        *collect_tuples(skewed.select("id").limit(3)),
        *((i << 30,) for i in range(-1, 100)),
        (None,),
    ]
    actual = filter_by_ids(skewed, create_df(spark, "id long", id_rows), "id")
    assert collect_multiset(actual) == collect_multiset(
        skewed.filter(F.col("id").isin([row_id for (row_id,) in id_rows]))
    )
    assert "PushedFilters: [Or(" in get_final_plan(actual)
