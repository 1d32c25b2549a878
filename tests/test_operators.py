"""Compare the generic operators with brute-force results, using large-table query plans."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starmart.operators import networks
from starmart.operators.calendar import build_calendar
from starmart.operators.communities import communities
from starmart.operators.components import connected_components
from starmart.operators.frames import replicate_rows
from starmart.operators.itemsets import find_frequent_itemsets
from starmart.operators.joins import (
    HotKeys,
    as_of_join,
    fits_broadcast,
    lookup_join,
    filter_unmatched,
)
from starmart.operators.ranking import compute_exact_medians, add_running_totals
from starmart.operators.sampling import sample_rows
from tests.support import assert_rows, collect_rows, create_df

SKEWED_ROWS = (
    [(1, "copy")] * 300 + [(None, "null")] * 200 + [(key, "rare") for key in range(400)]
)


def generate_baskets(seed: int) -> list[set[int]]:
    """Generate many small baskets and a few large ones containing most of the items."""
    rng = random.Random(seed)
    items = [*range(-3, 14), 63, 64, 2**40, -(2**63)]
    return [
        set(rng.sample(items, size)) for size in [1, 2, 3, 4] * 12 + [9, 15, 15, 18, 21]
    ]


def create_basket_items_df(spark, baskets: list[set[int]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket long, item long")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spread_spark, how):
    df = create_df(spread_spark, SKEWED_ROWS, "key long, note string")
    lookup_df = create_df(
        spread_spark, [(1, 1), (1, 2), (7, 3), (None, 4)], "key long, value long"
    )
    assert not fits_broadcast(lookup_df)
    assert_rows(
        lookup_join(df, lookup_df, "key", how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salting_distributes_exact_duplicates(spread_spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spread_spark.range(0, 9000, numPartitions=30).select(key)
    hot_keys = HotKeys(df, ["key"])
    counts_df = hot_keys.scatter(df).groupBy(*hot_keys.join_keys).count()
    assert counts_df.agg(F.max("count")).first()[0] <= 3000 / 5


@pytest.mark.parametrize(
    ("planning", "key_limit"),
    [("spark", 1000), ("spread_spark", 1000), ("spread_spark", 10)],
)
def test_filter_unmatched_is_independent_of_broadcast_limits(
    request, monkeypatch, planning, key_limit
):
    session = request.getfixturevalue(planning)
    monkeypatch.setattr("starmart.operators.joins.MAX_BROADCAST_KEYS", key_limit)
    df = create_df(session, SKEWED_ROWS, "key long, note string")
    lookup_df = create_df(session, [(2,), (2,), (3,), (None,)], "key long")
    expected = [row for row in SKEWED_ROWS if row[0] not in (None, 2, 3)]
    assert_rows(filter_unmatched(df, lookup_df, ["key"]), expected)


def test_as_of_join_matches_latest_version_on_or_before_date(spread_spark):
    first, second, third, fourth = (date(2024, 1, day) for day in range(1, 5))
    rows = [
        (1, first),
        (1, second),
        (1, third),
        (1, third),
        (1, fourth),
        (1, None),
        (None, third),
    ]
    df = create_df(spread_spark, rows, "key long, day date")
    versions = [(1, second, 20), (1, fourth, 40), (None, first, 0)]
    versions = create_df(spread_spark, versions, "key long, since date, price long")
    result_df = as_of_join(df, versions, "key", "day", "since").drop("since")
    prices = [None, 20, 20, 20, 40, None, None]
    assert_rows(
        result_df, [(*row, price) for row, price in zip(rows, prices, strict=True)]
    )


def test_running_totals_accumulate_per_group_across_range_partitions(spread_spark):
    sizes = {None: 150, "a": 1, "hot": 500, "z": 30}
    rows = [
        (group, step, step % 7 - 2)
        for group, size in sizes.items()
        for step in range(size)
    ]
    df = create_df(spread_spark, rows, "name string, step long, amount long")
    totals = [
        total
        for size in sizes.values()
        for total in accumulate(n % 7 - 2 for n in range(size))
    ]
    result_df = add_running_totals(df, F.asc("step"), {"total": "amount"}, ["name"])
    assert_rows(
        result_df, [(*row, total) for row, total in zip(rows, totals, strict=True)]
    )


def test_medians_are_exact_for_odd_even_and_skewed_groups(spread_spark):
    rng = random.Random(1)
    values = {
        size: [rng.randrange(300) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 2000)
    }
    values |= {5: [1.0, 1.0, 2.0, 2.0], 6: [-3.0, -3.0, -3.0, 9.0]}
    rows = [
        (key, *value_count)
        for key in values
        for value_count in Counter(values[key]).items()
    ]
    df = create_df(spread_spark, rows, "key long, value double, n long")
    expected = [(key, statistics.median(values[key])) for key in values]
    assert_rows(compute_exact_medians(df, "key", "value", "n"), expected)


def test_replicate_rows_indexes_each_copy_once_across_chunks(spark):
    counts = [0, 1, 4, 5, 8, 13]
    replicated_df = replicate_rows(
        create_df(spark, zip([*counts, None]), "n long"), "n", "copy", chunk=4
    )
    assert_rows(
        replicated_df, [(count, copy) for count in counts for copy in range(count)]
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = list(range(200))
    star = list(range(1000, 1300))
    edges = [
        *pairwise(chain),
        *[(star[-1], leaf) for leaf in star],
        (5, 4),
        (-1, -1),
        (-2, None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(create_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [chain, star]


def test_community_detection_is_robust_to_member_and_item_hubs(spark):
    rng = random.Random(4)
    hub_item = 999
    hub_member = -1
    edges = [(hub_member, item, 50) for item in range(30)]
    for member in range(150):
        member_items = rng.sample(range(member % 3, 30, 3), 6)
        edges += [(member, hub_item, 9), *[(member, item, 1) for item in member_items]]
    edges_df = create_df(spark, edges, "member long, item long, n long")
    assignments = collect_rows(
        communities(edges_df, "member", "item", "n").filter(
            F.col("member") != hub_member
        )
    )
    assert len({community for _, community in assignments}) == 3
    assert len({(member % 3, community) for member, community in assignments}) == 3


@pytest.mark.parametrize(
    ("min_baskets", "max_size", "large_basket"), [(1, 2, 4), (4, 4, 3)]
)
def test_itemsets_are_exact_when_large_baskets_are_processed_separately(
    spread_spark, min_baskets, max_size, large_basket
):
    baskets = generate_baskets(seed=min_baskets)
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_baskets
    ]
    basket_items_df = create_basket_items_df(spread_spark, baskets)
    assert_rows(
        find_frequent_itemsets(basket_items_df, min_baskets, max_size, large_basket),
        expected,
    )


def test_large_baskets_avoid_quadratic_pair_expansion(spark):
    size = 60_000
    baskets = [set(range(size)), set(range(1, size + 1)), {5, 9}, {0, -1}]
    basket_items_df = create_basket_items_df(spark, baskets)
    assert_rows(find_frequent_itemsets(basket_items_df, 3, 2), [([5, 9], 3)])
    degrees_df = networks.count_neighbours(
        networks.filter_multi_item_baskets(basket_items_df)
    )
    assert_rows(
        degrees_df.groupBy("neighbours").count(), [(1, 1), (size - 1, 1), (size, size)]
    )


def test_page_rank_and_degrees_match_adjacency_list_reference(spread_spark):
    baskets = [*generate_baskets(seed=2)[:-3], {500}]
    adjacency = defaultdict(Counter)
    for basket in baskets:
        for item in basket:
            adjacency[item].update(basket - {item})
    adjacency = {item: weights for item, weights in adjacency.items() if weights}
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[neighbour] * n / adjacency[neighbour].total()
                for neighbour, n in weights.items()
            )
            for item, weights in adjacency.items()
        }

    basket_items_df = networks.filter_multi_item_baskets(
        create_basket_items_df(spread_spark, baskets)
    )
    assert_rows(networks.page_rank(basket_items_df, iterations=6), scores.items())
    degrees = [(item, len(weights)) for item, weights in adjacency.items()]
    assert_rows(networks.count_neighbours(basket_items_df, large_basket=2), degrees)


def test_sample_depends_on_data_and_seed_but_not_partitioning(spark):
    df = spark.range(60_000).select(F.greatest("id", F.lit(30_000)).alias("value"))
    sample = collect_rows(sample_rows(df, 0.1, seed=1))
    assert_rows(sample_rows(df.repartition(5), 0.1, seed=1), sample)
    assert sorted(collect_rows(sample_rows(df, 0.1, seed=2))) != sorted(sample)
    assert 2700 < sample.count((30_000,)) < 3300
    assert 5600 < len(sample) < 6400


def test_calendar_uses_and_validates_date_bounds(spark):
    start, end = date(2000, 2, 29), date(2000, 3, 1)
    expected = [(20000229, start, 29, 2, 2000, 1), (20000301, end, 1, 3, 2000, 1)]
    assert_rows(build_calendar(spark, start, end), expected)
    with pytest.raises(ValueError, match="before it starts"):
        build_calendar(spark, end, start)
