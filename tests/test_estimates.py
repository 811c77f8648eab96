"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cartlake.analytics import estimates
from cartlake.definitions import get_query_sql, build_standalone_sql
from cartlake.entities import INGESTION_DATE
from tests.archives import DAY_1, combine_archives, make_messy_archive, write_archive
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write the messy archive plus high-cardinality data that no sketch can represent exactly."""
    rows = [
        {
            **dict.fromkeys(
                ["order_id", "customer_id", "customer_unique_id", "product_id"], f"n{n}"
            ),
            "seller_id": (
                "heavy" if n % 95 == 0 else "light" if n % 205 == 1 else f"n{n}"
            ),
            "order_purchase_timestamp": f"2024-0{n % 2 + 1}-15",
            "order_item_id": "1",
            "price": str(n * 7919 % 100_003),
            INGESTION_DATE: DAY_1,
        }
        for n in range(60_000)
    ]
    high_cardinality_archive = dict.fromkeys(["order", "order_item", "customer"], rows)
    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        combine_archives(make_messy_archive(), high_cardinality_archive),
    )


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, build_standalone_sql(sql))[1]


def test_distinct_buyers_are_within_five_percent(spark, crowded_dir):
    buyers_by_group = defaultdict(list)
    sql = """SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, customer_state, customer_unique_id
             FROM current_order JOIN current_customer USING (customer_id)
             WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL"""
    for month, state, buyer_id in run_reference_sql(crowded_dir, sql):
        for period in (month, month[:4], "all"):
            buyers_by_group[period, False, state].append(buyer_id)
            buyers_by_group[period, True, None].append(buyer_id)
    actual = estimates.approx_distinct_buyers(spark, crowded_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, len(buyer_ids)) for key, buyer_ids in buyers_by_group.items()],
    )
    for row in actual:
        assert row.approx_buyers == pytest.approx(
            len(set(buyers_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, crowded_dir
):
    sql = """SELECT product_category_name, list(price::DOUBLE ORDER BY price)
             FROM current_order_item LEFT JOIN current_product USING (product_id)
             WHERE price >= 0 GROUP BY ALL"""
    prices_by_category = dict(run_reference_sql(crowded_dir, sql))
    actual = estimates.approx_price_quantiles(spark, crowded_dir).collect()
    assert len(actual) == len(prices_by_category)
    for category, count, min_price, *quantiles, max_price in actual:
        prices = prices_by_category[category]
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for probability, price in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            assert price in prices
            assert bisect_right(prices, price) >= (probability - 0.01) * count
            assert bisect_left(prices, price) <= (probability + 0.01) * count


def test_heavy_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, crowded_dir
):
    heavy_hitters = {
        row[:3]: row
        for row in estimates.approx_heavy_keys(spark, crowded_dir).collect()
    }
    assert (DAY_1, "seller_id", "heavy") in heavy_hitters
    for column in ("seller_id", "product_id"):
        key_rows = run_reference_sql(
            crowded_dir,
            f"SELECT {INGESTION_DATE}, {column} FROM raw_order_item WHERE {column} IS NOT NULL",
        )
        daily_totals = Counter(day for day, _ in key_rows)
        for (day, value), count in Counter(key_rows).items():
            if row := heavy_hitters.pop((day, column, value), None):
                assert row.total_rows == daily_totals[day]
                assert (
                    abs(row.approx_rows - count) <= 0.005 * daily_totals[day] <= count
                )
            else:
                assert count < 0.01 * daily_totals[day]
    assert not heavy_hitters


def test_approx_rfm_scores_match_quintiles_within_one_percent_rank_error(
    spark, sample_dir
):
    actual = estimates.approx_customer_rfm(spark, sample_dir).collect()
    _, exact_rows = run_sql(sample_dir, get_query_sql("customer_rfm"))
    assert_same_rows(
        [row[:4] for row in actual],
        [(exact_row[0], *exact_row[2:5]) for exact_row in exact_rows],
    )
    for metric, sign, score in (
        ("recency_days", 1, "r_score"),
        ("frequency", -1, "f_score"),
        ("monetary", -1, "m_score"),
    ):
        sorted_values = sorted(sign * row[metric] for row in actual)
        assert len({(row[metric], row[score]) for row in actual}) == len(
            set(sorted_values)
        )
        for row in actual:
            percentile_rank = bisect_left(sorted_values, sign * row[metric]) / len(
                sorted_values
            )
            assert (
                1 + int(5 * max(percentile_rank - 0.01, 0))
                <= row[score]
                <= min(1 + int(5 * (percentile_rank + 0.01)), 5)
            )
