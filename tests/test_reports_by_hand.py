"""Test reports against hand-computed results for a few orders, covering ties, nulls and boundary values."""

from datetime import date, datetime
from math import radians

import pytest

from cartlake.catalog import all_queries
from cartlake.entities import (
    REVIEW_ANSWERED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from tests.archives import DAY_1, DAY_2, Archive, combine_archives, make_sale
from tests.compare import assert_same_rows, collect_rows

QUERIES = all_queries()
TIMESTAMP_COLUMNS = {
    "bought": PURCHASED_AT,
    "approved": APPROVED_AT,
    "carried": SHIPPED_AT,
    "delivered": DELIVERED_AT,
    "promised": ESTIMATED_DELIVERY_AT,
    "answered": REVIEW_ANSWERED_AT,
}


def order(
    order_id: str, day: date = DAY_1, without=(), **changes: str | None
) -> Archive:
    """Build an order archive (default: delivered, one book at 10.00 + 2.50 freight, purchased 2024-12-20, rated 5)."""
    return make_sale(
        day,
        order_id,
        without,
        **{TIMESTAMP_COLUMNS.get(name, name): value for name, value in changes.items()},
    )


def extra(entity: str, order_id: str, **changes: str | None) -> Archive:
    return {entity: order(order_id, **changes)[entity]}


@pytest.fixture
def check(spark, archive_dir):
    def assert_report_rows(
        query_name: str, orders: list[Archive], expected: list[tuple]
    ) -> None:
        assert_same_rows(
            collect_rows(
                QUERIES[query_name](spark, archive_dir(combine_archives(*orders)))
            ),
            expected,
        )

    return assert_report_rows


def test_payment_totals_count_each_order_once_at_max_payment_value(check):
    orders = [
        order("two items", payment_value="20.00", payment_installments="2"),
        order(
            "two items",
            DAY_2,
            order_item_id="2",
            payment_value="30.00",
            payment_installments="5",
        ),
        order("plain", payment_installments=None),
        order("unpaid", without=["order_payment"]),
        order("undated", bought="soon"),
    ]
    expected = [(202412, "voucher", 2, 2, 42.5, 5.0), (202412, None, 1, 0, 0.0, None)]
    check(
        "order_payment_totals", orders, [*expected, (None, "voucher", 1, 1, 12.5, 1.0)]
    )


def test_revenue_cube_distinguishes_null_year_from_subtotal(check):
    orders = [
        order("a"),
        extra("order_item", "a", order_item_id="2"),
        order("b", bought=None, seller_id="s2"),
        order("c", order_status="Delivered"),
    ]
    expected = []
    for level, category in enumerate(["books", None, "books", None]):
        expected += [
            (level, 2024, None, category, 2, 1, 1, 25.0),
            (level, None, None, category, 1, 1, 1, 12.5),
        ]
        expected += [(level + 4, None, None, category, 3, 2, 2, 37.5)]
    check("revenue_cube", orders, expected)


def test_top_products_break_ties_by_id_and_report_share_of_category_total(check):
    prices = {"d": "20.00", "c": "10.00", "b": "10.00", "a": "10.00"}
    orders = [
        order(name, product_id=name, price=price, bought="2024-12-31 23:59:59")
        for name, price in prices.items()
    ]
    orders += [
        order("free", price="0", bought="2025-01-01"),
        order("undated", bought=None),
    ]
    expected = [
        (2024, 4, "books", 1, "d", 1, 20.0, 0.4),
        (2024, 4, "books", 2, "a", 1, 10.0, 0.2),
        (2024, 4, "books", 3, "b", 1, 10.0, 0.2),
        (2025, 1, "books", 1, "p1", 1, 0.0, None),
    ]
    check("top_products_per_category", orders, expected)


def test_cohort_retention_counts_unique_customers_by_calendar_month(check):
    orders = [
        order("canceled", bought="2024-01-01", order_status="canceled"),
        order("first", bought="2024-11-30 23:59:59"),
        order("a second later", bought="2024-12-01", customer_id="c2"),
        order("same month", bought="2024-12-31"),
        order("after a gap", bought="2025-02-01"),
        order(
            "other person",
            bought="2024-11-01",
            customer_id="c3",
            customer_unique_id="u2",
        ),
        order("nobody", bought="2024-11-01", customer_id="c4", customer_unique_id=None),
    ]
    monthly_rows = [(0, 2, 2, 2, 1.0), (1, 1, 2, 2, 0.5), (3, 1, 1, 2, 0.5)]
    check(
        "customer_cohort_retention",
        orders,
        [(date(2024, 11, 1), *row) for row in monthly_rows],
    )


def test_delivery_performance_uses_discrete_quantiles_and_date_level_lateness(check):
    delivery_times = [
        "2024-12-20 10:00:00",
        "2024-12-21 00:00:00",
        "2024-12-23 23:59:59",
        "2024-12-30",
    ]
    orders = [
        order(time, delivered=time, promised="2024-12-23")
        for time in [*delivery_times, "2024-12-20 09:59:59"]
    ]
    orders += [
        extra("order_item", "2024-12-30", order_item_id="2"),
        order("unpromised", delivered="2024-12-25"),
    ]
    check("delivery_performance", orders, [(None, None, 4, 1, 3.5, 1, 10)])


def test_rolling_revenue_windows_span_calendar_days(check):
    prices = {1: "1.00", 7: "2.00", 8: "4.00", 28: "0.00", 29: "16.00", 30: "-1.00"}
    orders = [
        order(str(day), bought=f"2024-12-{day:02}", price=price)
        for day, price in prices.items()
    ]
    totals_by_day = {
        1: (1.0, 1.0, 1.0, 1.0, 1),
        7: (2.0, 3.0, 3.0, 3.0, 2),
        8: (12.0, 14.0, 15.0, 15.0, 3),
        28: (0.0, 0.0, 15.0, 15.0, 4),
        29: (16.0, 16.0, 30.0, 31.0, 4),
    }
    orders.append(extra("order_item", "8", order_item_id="2", price="8.00"))
    check(
        "seller_rolling_revenue",
        orders,
        [("s1", date(2024, 12, day), *totals) for day, totals in totals_by_day.items()],
    )


def test_backlog_opens_and_closes_shipments_at_daily_grain(check):
    orders = [
        order(
            "same day", approved="2024-12-01 12:00:00", carried="2024-12-01 08:00:00"
        ),
        order(
            "two days",
            approved="2024-12-01",
            carried="2024-12-03",
            order_status="Canceled",
        ),
        order("still open", approved="2024-12-03", order_status=None),
        order("backwards", approved="2024-12-02", carried="2024-12-01"),
        order("unavailable", approved="2024-12-02", order_status="unavailable"),
        order("unapproved", carried="2024-12-02"),
    ]
    check(
        "seller_open_backlog",
        orders,
        [("s1", date(2024, 12, 1), 2, 1, 1), ("s1", date(2024, 12, 3), 1, 1, 1)],
    )


def test_rating_at_purchase_uses_strictly_earlier_reviews_and_breaks_ties_by_lowest_score(
    check,
):
    orders = [
        order("headless", without=["order"], answered="2024-12-01", review_score="5"),
        order("a", bought="2024-12-01", answered="2024-12-05", review_score="4"),
        extra("order_item", "a", order_item_id="2"),
        order("b", bought="2024-12-05", answered="2024-12-05", review_score="3"),
        order(
            "c", bought="2024-12-05 00:00:01", answered="2024-12-02", review_score="6"
        ),
    ]
    expected = [
        ("a", "s1", datetime(2024, 12, 1), 0, None, None),
        ("b", "s1", datetime(2024, 12, 5), 1, 5.0, 5),
        ("c", "s1", datetime(2024, 12, 5, 0, 0, 1), 3, 4.0, 3),
    ]
    check("seller_rating_at_purchase", orders, expected)


def test_adjusted_rating_splits_deviation_between_seller_and_its_only_product(check):
    # The scores are 1.75 above and below their mean. Each effect e satisfies e = (1.75 - e) / 6, so e = 0.25.
    orders = [
        order("good"),
        extra("order_item", "good", order_item_id="2"),
        order("poor", seller_id="s2", product_id="p2", review_score="1"),
        extra("order_review", "poor", review_id="r2", review_score="2"),
        order("misrated", seller_id="s3", review_score="0"),
    ]
    check("seller_adjusted_rating", orders, [("s1", 1, 5.0, 3.5), ("s2", 1, 1.5, 3.0)])


def test_freight_bands_round_down_and_keep_unknown_distances(check):
    def make_order_at(name: str, latitude: str, **changes: str) -> Archive:
        zip_prefixes = {
            "customer_zip_code_prefix": name,
            "geolocation_zip_code_prefix": name,
        }
        return order(
            name, customer_id=name, geolocation_lat=latitude, **zip_prefixes, **changes
        )

    orders = [
        order("home"),
        make_order_at("near", "3.74"),
        make_order_at("far", "3.75", price="0"),
        make_order_at("off the globe", "91"),
    ]
    expected = [
        (0, 2, 6371 * radians(2.24) / 2, 2.5, 0.25),
        (250, 1, 6371 * radians(2.25), 2.5, None),
    ]
    orders.append(order("refund", freight_value="-1"))
    check("freight_by_distance", orders, [*expected, (-1, 1, None, 2.5, 0.25)])


def test_constraint_report_counts_length_duplicate_null_and_orphan_violations(check):
    orders = [
        order("fits", order_status="é" * 30),
        order("long", order_status="x" * 30 + " "),
        extra("order_item", "long", order_item_id="1.9"),
        *[extra("order_item", "fits", order_item_id="first")] * 2,
        order("early", without=["product"], product_id="p2"),
        order("later", DAY_2, without=["seller"], product_id="p2"),
    ]
    violations = [
        ("order_status", "too_long", 2),
        ("order_item_id", "duplicate", 1),
        ("order_item_id", "null", 2),
    ]
    violations.append(("product_id", "orphan", 1))
    check(
        "warehouse_constraint_report",
        orders,
        [(DAY_1, "fact_order", *row) for row in violations],
    )


def test_view_coverage_reports_first_exclusion_reason(check):
    unknown_location = {"customer_id": "c2", "customer_zip_code_prefix": "9"}
    excluded_order = order(
        "hidden", order_status=None, bought=None, price="1.00", **unknown_location
    )
    expected = [
        ("vw_monthly_revenue", "not_delivered", 1, 1.0, 2.5),
        ("vw_sales_by_region", "no_customer_location", 1, 1.0, 2.5),
        ("vw_customer_rfm", "no_purchase_date", 1, 1.0, 2.5),
    ]
    expected += [(row[0], "shown", 1, 10.0, 2.5) for row in expected]
    expected += [
        (f"vw_{entity}_performance", "shown", 2, 11.0, 5.0)
        for entity in ("seller", "product")
    ]
    check("view_coverage", [order("shown"), excluded_order], expected)


def test_fact_conflicts_count_distinct_accepted_versions_and_resolve_by_seller_first(
    check,
):
    orders = [
        order("a"),
        order("a", seller_id="s2", price="5.00"),
        extra("order_item", "a"),
        extra("order_item", "a", product_id="unknown", price="99.00"),
        order("a", DAY_2, price="7.00"),
        *[order("mere repeat")] * 2,
    ]
    check("warehouse_fact_conflicts", orders, [(DAY_1, "a", 1, 2, 10.0, 5.0, 10.0)])


def test_category_is_untranslated_when_product_batch_lacks_translation(check):
    orders = [
        order("translated"),
        order("late", DAY_2, ["category_translation"], product_id="p2", price="3.00"),
        extra("product", "unsold", product_id="p3", product_category_name="jogos"),
        order("no category", product_id="p4", product_category_name=None),
    ]
    check(
        "untranslated_categories",
        orders,
        [("livros", 1, 1, 3.0, "books"), ("jogos", 1, 0, 0.0, None)],
    )


def test_carrier_handover_at_deadline_is_on_time(check):
    handover_times = ["2024-12-31 23:00:00", "2025-01-01 00:30:00", None]
    orders = [
        order(str(time), carried=time, shipping_limit_date=handover_times[0])
        for time in handover_times
    ]
    orders += [
        order(
            "canceled", order_status="canceled", shipping_limit_date=handover_times[0]
        ),
        order("no deadline"),
    ]
    check(
        "seller_deadline_compliance",
        orders,
        [("s1", date(2024, 12, 1), 3, 1, 1, 1, 1.5)],
    )


def test_delivery_delay_rounds_up_to_whole_weeks(check):
    scores = {
        "03": "5",
        "04": "4",
        "10 23:59:59": "3",
        "11": "2",
        "17": "3",
        "18": None,
    }
    orders = [
        order(
            day,
            bought="2024-12-01",
            promised="2024-12-10",
            delivered=f"2024-12-{day}",
            review_score=score,
        )
        for day, score in scores.items()
    ]
    expected = [
        (-1, 1, 1, 5.0, 0.0),
        (0, 2, 2, 3.5, 0.0),
        (1, 2, 2, 2.5, 0.5),
        (2, 1, 0, None, None),
    ]
    check("review_score_by_delay", orders, expected)


def test_out_of_order_funnel_step_is_counted_but_excluded_from_average(check):
    orders = [
        order("usual", approved="2024-12-20 13:00:00", carried="2024-12-21 13:00:00"),
        order(
            "backwards", approved="2024-12-20 10:00:00", carried="2024-12-20 09:00:00"
        ),
        order("skipping", delivered="2024-12-25"),
        order("undated", bought=None, approved="2024-12-20"),
    ]
    steps = [
        ("approval", 3, 2, 0, 1.5),
        ("handover", 3, 2, 1, 24.0),
        ("delivery", 3, 1, 0, None),
    ]
    check(
        "order_fulfilment_funnel",
        orders,
        [(date(2024, 12, 1), *step) for step in steps],
    )
