"""Test distributed operators against plain Python references, using skewed keys and many partitions."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate, combinations
from math import asin, cos, radians, sin, sqrt
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from cartlake.frames import create_report_df
from cartlake.operators import baskets
from cartlake.operators.components import component_roots
from cartlake.operators.merge import apply_updates, compute_updates, with_surrogate_keys
from cartlake.operators.nearest import nearest_sites
from cartlake.operators.ranking import exact_medians, with_running_total, with_tiles
from cartlake.operators.survivors import latest_rows, first_rows_by_key
from cartlake.sources.scratch import materialize
from tests.archives import DAY_1, DAY_2, DAY_3
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_deduplication_keeps_one_intact_row_and_sorts_nulls_last(spark):
    rows = [
        ("k", DAY_1, "a", None),
        ("k", DAY_1, "b", "a"),
        ("k", DAY_2, None, "a"),
        ("k", DAY_2, "z", "z"),
    ]
    df = create_report_df(spark, rows, "key string, day date, one string, two string")
    assert first_rows_by_key(df, ["key"], ["one", "two"]).collect() == [
        ("k", "a", None)
    ]
    assert latest_rows(df, ["key"], "day", ["one", "two"]).collect() == [
        ("k", DAY_2, "z", "z")
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 5, 12, 503])
def test_tiles_match_ntile(spark, count):
    rng = Random(count)
    rows = [(None if n == 2 else f"id{n}", rng.randrange(3), 7) for n in range(count)]
    df = create_report_df(spark, rows, "id string, few int, same int")
    actual_df = with_tiles(df, {"a": -col("few"), "b": col("same")}, "id", 5)
    expected_df = df.selectExpr(
        "*",
        *(
            f"ntile(5) OVER (ORDER BY {order_by}, id NULLS LAST)"
            for order_by in ("few DESC", "same")
        ),
    )
    assert_same_rows(collect_rows(actual_df), expected_df.collect())


def test_running_total_accumulates_across_range_partitions(spark):
    amounts = [Decimal(n * 37 % 101) / 4 for n in range(300)]
    df = create_report_df(spark, enumerate(amounts), "id int, amount decimal(12,2)")
    actual_df = with_running_total(df, ["id"], "amount").select(
        "place", "running_total", "grand_total"
    )
    assert sorted(actual_df.collect()) == [
        (n, total, sum(amounts)) for n, total in enumerate(accumulate(amounts), 1)
    ]


def test_median_is_exact_for_group_spanning_range_partitions(spark):
    rng = Random(1)
    groups = {
        "hot": [float(rng.randrange(50)) for _ in range(900)],
        "even": [1.0, 4.0],
        "lone": [7.0],
    }
    rows = [
        (key, value, n)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    actual_df = exact_medians(
        create_report_df(spark, rows, "key string, value double, n int"),
        ["key"],
        "value",
        "n",
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(key, len(values), median(values)) for key, values in groups.items()],
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def make_keyed_df(num_partitions: int):
        return with_surrogate_keys(
            spark.range(0, 200_000, 1, num_partitions), "key", ["id"], above=41
        )

    min_key, distinct_count = (
        make_keyed_df(2).agg(F.min("key"), count_distinct("key")).first()
    )
    assert min_key > 41 and distinct_count == 200_000
    assert make_keyed_df(2).exceptAll(make_keyed_df(7)).isEmpty()


def _apply_updates(target_df, source_df, update_columns: list[str]) -> list:
    """Return the merged target rows, each flagged with whether a value changed (null if no source row matched)."""
    updates_df = compute_updates(target_df, source_df, ["key"], update_columns).select(
        "key", "revised", "is_updated"
    )
    merged_df = apply_updates(target_df, updates_df, ["key"])
    return sorted(merged_df.join(updates_df.drop("revised"), "key", "left").collect())


def test_merge_overwrites_listed_columns_even_with_null_unless_source_is_stale(spark):
    def make_df(*rows: tuple[str, str | None, str, date]):
        schema = "key string, moving string, frozen string, first_loaded date, last_loaded date"
        return create_report_df(spark, [(*row, row[-1]) for row in rows], schema)

    target_df = make_df(
        *((key, "old", "old", DAY_2) for key in ("absent", "nulled", "same", "stale"))
    )
    source_df = make_df(
        ("new", "new", "new", DAY_3),
        ("nulled", None, "new", DAY_3),
        ("same", "old", "new", DAY_3),
        ("stale", "new", "new", DAY_1),
    )
    assert _apply_updates(target_df, source_df, ["moving"]) == [
        ("absent", "old", "old", DAY_2, DAY_2, None),
        ("nulled", None, "old", DAY_2, DAY_3, True),
        ("same", "old", "old", DAY_2, DAY_3, False),
        ("stale", "old", "old", DAY_1, DAY_2, False),
    ]


def test_merge_prefers_dated_row_over_undated_row(spark):
    schema = "key string, value string, first_loaded date, last_loaded date"
    dated_df = create_report_df(spark, [("k", "dated", DAY_1, DAY_1)], schema)
    undated_df = create_report_df(spark, [("k", "undated", DAY_2, None)], schema)
    assert _apply_updates(dated_df, undated_df, ["value"]) == [
        ("k", "dated", DAY_1, DAY_1, False)
    ]
    assert _apply_updates(undated_df, dated_df, ["value"]) == [
        ("k", "dated", DAY_1, DAY_1, True)
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, n) for n in range(1000, 1400)),
        (2001, 2002),
        (2002, 2000),
        (2000, 2001),
    ]
    edges += [(3000, 3000), (3001, None)]
    roots = dict(
        component_roots(
            create_report_df(spark, edges, "a int, b int"), "a", "b"
        ).collect()
    )
    assert roots == {
        node: node // 1000 * 1000 for edge in edges[:-2] for node in edge if node % 1000
    }


def _describe_members(members_df):
    return materialize(baskets.with_basket_stats(members_df), "members")


def test_pair_and_neighbour_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TILE_WIDTH", 7)
    rng = Random(3)
    orders = [
        sorted(rng.sample(range(80), size))
        for size in [70, 40, 40, 1, 1] + [2, 3, 5] * 20
    ]
    members_df = _describe_members(
        create_report_df(
            spark,
            [(n, p) for n, order in enumerate(orders) for p in order],
            "order_id int, product_id int",
        )
    )
    pair_counts = Counter(pair for order in orders for pair in combinations(order, 2))
    actual = {
        (row.product_a, row.product_b): row.together
        for row in baskets.repeated_pairs(members_df).collect()
    }
    assert actual == {pair: count for pair, count in pair_counts.items() if count >= 2}
    neighbour_counts = Counter(dict(baskets.neighbour_counts(members_df).collect()))
    assert neighbour_counts == Counter(p for pair in pair_counts for p in pair)


def test_large_basket_is_counted_without_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "0 AS order_id", "id AS product_id"
    )
    members_df = _describe_members(
        large_basket_df.union(spark.range(2).selectExpr("1", "id"))
    )
    assert baskets.repeated_pairs(members_df).collect() == [(0, 1, 2, 2, 2)]
    assert baskets.neighbour_counts(members_df).groupBy(
        "neighbours"
    ).count().collect() == [(199_999, 200_000)]


def test_identical_large_baskets_are_counted_without_pair_explosion(spark):
    identical_baskets_df = spark.range(100_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    members_df = _describe_members(
        identical_baskets_df.union(spark.range(49_999, 50_001).selectExpr("2", "id"))
    )
    counts_df = baskets.neighbour_counts(members_df).groupBy("neighbours").count()
    assert sorted(counts_df.collect()) == [(1, 1), (49_999, 49_999), (50_000, 1)]


def _haversine_km(a, b) -> float:
    lat_a, lng_a, lat_b, lng_b = map(radians, (*a, *b))
    return (
        2
        * 6371
        * asin(
            sqrt(
                sin((lat_b - lat_a) / 2) ** 2
                + cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
            )
        )
    )


def test_nearest_sites_match_brute_force_in_clusters_at_poles_and_across_antimeridian(
    spark,
):
    rng = Random(4)

    def generate_points(count: int) -> list[tuple[float, float]]:
        uniform_points = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return uniform_points + [
            (rng.gauss(-23, 0.05), rng.gauss(-46, 0.05)) for _ in range(300)
        ]

    sites = generate_points(12) + [
        (0.0, 179.9),
        (0.0, 179.9),
        (89.9, 0.0),
        (50.0, 0.5),
        (50.0, -0.5),
    ]
    points = generate_points(200) + [
        (0.0, -179.9),
        (90.0, 77.0),
        (-90.0, 0.0),
        (50.0, 0.0),
        sites[0],
    ]

    def make_df(id_column: str, locations: list):
        return create_report_df(
            spark,
            [(n, *location) for n, location in enumerate(locations)],
            f"{id_column} int, lat double, lng double",
        )

    actual = sorted(
        nearest_sites(make_df("point", points), make_df("site", sites)).collect()
    )
    expected = [
        min((_haversine_km(point, site), n) for n, site in enumerate(sites))
        for point in points
    ]
    assert [row.site for row in actual] == [site for _, site in expected]
    assert [row.distance_km for row in actual] == pytest.approx(
        [km for km, _ in expected]
    )
