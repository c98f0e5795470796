"""Test operators against brute-force results, using skewed data with broadcast joins disabled."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, count, lit, when

from rentlens.operators.components import connected_components
from rentlens.operators.cooccurrence import find_frequent_pairs, generate_item_pairs
from rentlens.operators.copies import repeated
from rentlens.operators.itemsets import find_frequent_itemsets
from rentlens.operators.joins import (
    fits_broadcast,
    lookup_join,
    bitmap_prefilter,
    split_by_bitmap_filter,
)
from rentlens.operators.ordered import compute_medians, ordered
from rentlens.operators.partitions import salt
from rentlens.operators.range_tree import RangeTree
from rentlens.operators.sessions import aggregate_time_buckets, with_session_start
from rentlens.operators.similarity import choose_lsh_params, find_similar_sets
from rentlens.operators.skyline import skyline
from rentlens.operators.top import top_per_group
from rentlens.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    count_shuffled_bytes,
    make_df,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)

_rng = Random(5)
# Key 0 is a hot key with about two thirds of the rows; values contain many ties.
SKEWED_ROWS = [
    (_rng.choice([0] * 12 + [1, 2, 3, 4, 5, None]), _rng.randint(0, 6), row_id)
    for row_id in range(300)
]
SKEWED_SCHEMA = "key bigint, value bigint, id bigint"


def get_sorted_group(key):
    return sorted(
        (value, row_id) for row_key, value, row_id in SKEWED_ROWS if row_key == key
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large, concurrently, how):
    facts_df = make_df(large, SKEWED_SCHEMA, SKEWED_ROWS + SKEWED_ROWS[:40])
    lookup_df = make_df(
        large, "key int, label string", [(0, "a"), (0, "b"), (2, None), (None, "c")]
    )

    def check(how):
        assert_same_rows(
            lookup_join(facts_df, lookup_df, "key", how),
            facts_df.join(lookup_df, "key", how),
        )

    concurrently(check)


def test_salted_join_distributes_duplicate_rows_across_partitions(large):
    facts_df = large.range(0, 6400, 1, 64).selectExpr("id div 6400 AS key")
    assert (
        largest_partition_share(
            lookup_join(facts_df, make_df(large, "key bigint", [(0,)]), "key")
        )
        < 0.6
    )


def test_salt_ignores_row_order_and_floating_point_error(spark):
    def compute_salts(df):
        return df.select("id", salt(df, lit(16)))

    original_df = spark.range(0, 99, 1, 1).withColumn("total", lit(0.1 + 0.2))
    retried_df = spark.range(98, -1, -1, 1).withColumn("total", lit(0.3))
    assert_same_rows(compute_salts(original_df), compute_salts(retried_df))


@pytest.mark.parametrize(("words", "at_most"), [(1, 5000), (1000, 120)])
def test_bitmap_prefilter_has_no_false_negatives(large, words, at_most):
    keys_df = large.range(0, 5000, 50)
    candidates = collect_sorted_rows(
        bitmap_prefilter(large.range(5000), keys_df, ["id"], words)
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(candidates) <= at_most
    )


def test_bitmap_split_assigns_each_row_to_exactly_one_output(large):
    df = make_df(large, "id bigint", zip([None, 7, 7, *range(200)]))
    candidates_df, unmatched_df = split_by_bitmap_filter(
        df, large.range(0, 200, 50), ["id"], words=2
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.count() > 150 and unmatched_df.where("id % 50 = 0").isEmpty()


def test_repeated_expands_row_counts_across_chunks(large):
    counts_df = make_df(large, "key string, n bigint", [("a", 1), ("b", 4), (None, 9)])
    assert_same_rows(
        repeated(counts_df, ["key"], "n", 4), zip(["a", *"bbbb", *[None] * 9])
    )


def test_fits_broadcast_uses_actual_table_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    df = materialize(session.range(100).selectExpr("id", "repeat('x', 1000) AS text"))
    assert not fits_broadcast(df)
    assert fits_broadcast(df.where("id < 10"))


def test_positions_sums_and_neighbours_span_partitions(large):
    sparse_id = when(col("id") % 50 == 0, col("id"))
    groups = ordered(
        make_df(large, SKEWED_SCHEMA, SKEWED_ROWS), ["key"], ["value", "id"]
    )
    expected = defaultdict(list)
    for row in SKEWED_ROWS:
        group = get_sorted_group(row[0])
        index = group.index(row[1:])
        earlier, later = group[:index], group[index + 1 :]
        previous_id = next(
            (row_id for _, row_id in earlier[::-1] if row_id % 50 == 0), None
        )
        next_id = next((row_id for _, row_id in later if row_id % 50 == 0), None)
        sums = sum(value for value, _ in earlier), sum(value for value, _ in group)
        expected["sums"].append((*row, index + 1, *sums))
        expected["neighbours"].append((*row, previous_id, next_id))
    summed = groups.with_position("position").with_sums(col("value"), "before", "total")
    assert_same_rows(summed.rows, expected["sums"])
    neighbours = groups.with_previous(sparse_id, "previous").with_next(
        sparse_id, "next"
    )
    assert_same_rows(neighbours.rows, expected["neighbours"])


def test_position_among_numbers_rows_per_key_across_partitions(large):
    groups = ordered(make_df(large, SKEWED_SCHEMA, SKEWED_ROWS), [], ["value", "id"])
    expected = [
        (*row, get_sorted_group(row[0]).index(row[1:]) + 1) for row in SKEWED_ROWS
    ]
    assert_same_rows(groups.with_position_among("key", "position").rows, expected)


def test_rank_counts_include_ties_across_partitions(large):
    groups = ordered(
        make_df(large, SKEWED_SCHEMA, SKEWED_ROWS), ["key"], ["value", "id"]
    )
    result_df = groups.with_standing().rows
    expected = []
    for key, value, row_id in SKEWED_ROWS:
        counts = Counter(
            (other > value) - (other < value) for other, _ in get_sorted_group(key)
        )
        expected.append((row_id, counts[-1], counts[0], counts[1], counts.total()))
    assert_same_rows(
        result_df.select("id", "below", "tied", "above", "peers"), expected
    )


def test_window_over_single_large_group_is_distributed(large):
    df = large.range(8000).withColumn("key", lit(1))
    numbered_df = ordered(df, ["key"], ["id"]).with_position("position").rows
    assert largest_partition_share(numbered_df.where("position > 0")) < 0.35


def test_medians_are_exact(large):
    histogram_df = (
        make_df(large, SKEWED_SCHEMA, SKEWED_ROWS).groupBy("key", "id").count()
    )
    keys = {key for key, _, _ in SKEWED_ROWS}
    expected = [
        (key, float(median(row_id for _, row_id in get_sorted_group(key))))
        for key in keys
    ]
    assert_same_rows(compute_medians(histogram_df, ["key"], "id", "count"), expected)


@pytest.mark.parametrize("limit", [3, 1000])
def test_top_rows_per_group(large, limit):
    top_df = top_per_group(
        make_df(large, SKEWED_SCHEMA, SKEWED_ROWS), ["key"], ["value", "id"], limit
    )
    ranked_rows = [
        (*row, get_sorted_group(row[0]).index(row[1:]) + 1) for row in SKEWED_ROWS
    ]
    assert_same_rows(top_df, [row for row in ranked_rows if row[-1] <= limit])


def test_top_per_group_applies_partial_limit_before_shuffle(large):
    top_df = top_per_group(
        large.range(99).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert "Partial" in get_physical_plan(top_df)


def test_connected_components_handles_chains_stars_and_degenerate_edges(large):
    chain = Random(2).sample(range(1000, 1400), 400)
    groups = [chain, list(range(-1, 150)), [2**40, 2**41]]
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(150)),
        (2**40, 2**41),
    ]
    edges += [(2**41, 2**40), (7000, 7000), (None, 7001)]
    components = defaultdict(list)
    for node, label in collect_sorted_rows(
        connected_components(make_df(large, "a bigint, b bigint", edges), 40)
    ):
        components[label].append(node)
    assert {label: set(nodes) for label, nodes in components.items()} == {
        min(g): set(g) for g in groups
    }


def test_item_pairs_are_generated_exactly_once_across_blocks(large):
    groups = {1: range(23), 2: [5], 3: [7, 2, 9]}
    df = make_df(
        large, "key int, item bigint", [(key, n) for key in groups for n in groups[key]]
    )
    pairs_df = generate_item_pairs(df, ["key"], "item", items_per_block=4)
    expected = [
        (key, *pair) for key in groups for pair in combinations(sorted(groups[key]), 2)
    ]
    assert_same_rows(pairs_df, expected)


def test_frequent_pairs_count_hot_groups_without_enumerating_their_pairs(large):
    # The two hot groups would generate about 400 million pairs in total.
    hot_groups = [range(20_000), range(5, 20_000)]
    small_groups = [range(0, 24, 2), range(9), [1, 2], [1, 2, 19_999], [7]]
    groups = [*hot_groups, *small_groups]
    rows = [(key, item) for key, items in enumerate(groups) for item in items]

    def count_support(*items):
        return sum(all(item in group for item in items) for group in groups)

    candidates = {pair for items in small_groups for pair in combinations(items, 2)}
    expected = [
        (a, b, count_support(a, b), count_support(a), count_support(b))
        for a, b in candidates
        if count_support(a, b) > 2
    ]
    pairs_df = find_frequent_pairs(
        make_df(large, "key int, item bigint", rows), "key", "item", 3, 4
    )
    assert_same_rows(pairs_df, expected)


def test_frequent_itemsets_respect_max_size(large):
    rng = Random(3)
    baskets = [sorted(rng.sample(range(8), rng.randint(1, 7))) for _ in range(40)]
    baskets += [list(range(2, 8))] * 5
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(large, "id int, item bigint", rows), "id", "item", 9, 4
    )
    assert_same_rows(
        itemsets_df, [(list(items), n) for items, n in counts.items() if n >= 9]
    )


def test_range_tree_joins_each_point_in_range_exactly_once(spark):
    tree, points = RangeTree(11), range(12)
    ranges = [(first, last) for first in range(-2, 18) for last in range(-2, 18)]
    points_df = make_df(spark, "point int", zip(points))
    ranges_df = make_df(spark, "first int, last int", ranges)
    joined_df = tree.over_range(ranges_df, ranges_df["first"], ranges_df["last"]).join(
        tree.at_point(points_df, points_df.point), "node"
    )
    expected = [
        (first, last, n) for first, last in ranges for n in points if first <= n <= last
    ]
    assert_same_rows(joined_df.drop("node"), expected)


def test_session_continues_when_inactivity_equals_gap(spark):
    gap = timedelta(minutes=10)
    minutes = [0, 9, 19, 29.001, 29.001, 39, 60]
    events_df = make_df(
        spark, "key int, time timestamp", [(1, at(minutes=n)) for n in minutes]
    )
    buckets_df = aggregate_time_buckets(
        events_df, ["key"], "time", gap, count("*").alias("events")
    )
    sessions_df = (
        with_session_start(buckets_df, ["key"], gap).groupBy("started_at").sum("events")
    )
    assert_same_rows(
        sessions_df, [(at(), 3), (at(minutes=29.001), 3), (at(minutes=60), 1)]
    )


def test_similar_sets_have_high_recall_and_no_false_positives(large):
    rng = Random(4)
    base_sets = [rng.sample(range(-40, 200), 16) for _ in range(12)]
    sets = [{*base[rng.randint(0, 3) :], rng.randint(0, 9)} for base in base_sets * 8]
    sets += [sets[0]] * 5
    expected = {
        (a, b, len(first & second), len(first & second) / len(first | second))
        for (a, first), (b, second) in combinations(enumerate(sets), 2)
        if 5 * len(first & second) >= 4 * len(first | second)
    }
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    actual = collect_sorted_rows(
        find_similar_sets(
            make_df(large, "id bigint, item bigint", rows), Fraction(4, 5)
        )
    )
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_similarity_search_handles_small_and_very_large_sets(large):
    groups = [range(20), range(20), range(21), range(25), range(26), range(50_000)]
    groups += [range(3)] * 2
    rows = [(set_id, item) for set_id, items in enumerate(groups) for item in items]
    expected = [
        (a, b, len(first), len(first) / len(second))
        for (a, first), (b, second) in combinations(enumerate(groups[:6]), 2)
        if 5 * len(first) >= 4 * len(second)
    ]
    items_df = make_df(large, "id bigint, item bigint", rows)
    assert_same_rows(find_similar_sets(items_df, Fraction(4, 5), 8), expected)


def test_sets_spanning_many_partitions_do_not_shuffle_partial_minhashes(large):
    num_sets, set_size = 2000, 12
    # Each partition contains one item from every set, and the sets are disjoint.
    df = large.range(0, num_sets * set_size, 1, set_size).selectExpr(
        f"id % {num_sets} AS id", "id AS item"
    )

    def run_search():
        assert_same_rows(find_similar_sets(df, Fraction(4, 5)), [])

    assert count_shuffled_bytes(large, run_search) < 200 * num_sets * set_size


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95])
def test_lsh_params_meet_target_recall(threshold):
    num_bands, rows_per_band = choose_lsh_params(threshold, 0.99)
    assert 1 - (1 - threshold**rows_per_band) ** num_bands >= 0.99


def test_skyline_returns_non_dominated_points_across_blocks(large):
    rng = Random(6)
    coordinates = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(200)]
    points = [
        (rng.choice("aab"), x, y, rng.randint(0, 2) - x - y) for x, y in coordinates
    ]

    def dominates(first, second):
        no_worse = all(a <= b for a, b in zip(first[1:], second[1:]))
        return first[0] == second[0] and first != second and no_worse

    df = make_df(large, "key string, x double, y double, z double", points)
    skyline_df = skyline(df, "key", [df.x, df.y, df.z], points_per_block=16)
    expected = [
        point
        for point in points
        if not any(dominates(other, point) for other in points)
    ]
    assert_same_rows(
        skyline_df.selectExpr("key", "int(x)", "int(y)", "int(z)"), expected
    )
