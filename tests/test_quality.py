"""Test that each data quality check fails on the defect it targets and on no other."""

import pytest

from cartlake.warehouse.quality import (
    check_warehouse,
    get_failed_check_numbers,
    run_checks,
    standard_checks,
)

DIMENSION_KEYS = {
    "dim_location": "location_key",
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_product": "product_key",
    "dim_time": "date_key",
}
FACT_COLUMNS = [
    *(
        "customer_key",
        "product_key",
        "seller_key",
        "customer_location_key",
        "seller_location_key",
    ),
    *("order_date_key", "price", "freight_value", "review_score"),
]


def make_one_row_star(spark, **fact_overrides: str) -> dict:
    """Build a star schema of one-row tables with every value 1, except fact columns overridden by SQL expressions."""
    base_df = spark.range(0, 1, 1, 1)
    fact_df = base_df.selectExpr(
        *(f"double({fact_overrides.get(name, 1)}) AS {name}" for name in FACT_COLUMNS)
    )
    dimensions = {
        name: base_df.selectExpr(f"1 AS {key}") for name, key in DIMENSION_KEYS.items()
    }
    return dimensions | {"fact_order": fact_df}


def get_failed_checks(spark, tables: dict, volume_threshold: int = 0) -> list[int]:
    return get_failed_check_numbers(
        run_checks(spark, tables, standard_checks(volume_threshold))
    )


def test_valid_star_schema_passes_and_every_check_is_logged(spark, caplog):
    caplog.set_level("INFO", "cartlake")
    tables = make_one_row_star(
        spark, price="0", review_score="NULL", seller_location_key="NULL"
    )
    assert get_failed_checks(spark, tables) == []
    assert caplog.text.count(": pass (observed") == 17


@pytest.mark.parametrize(
    ("table", "failed"),
    [
        ("dim_location", [1, 12, 13]),
        ("dim_customer", [2]),
        ("dim_seller", [3]),
        ("dim_product", [4]),
        ("dim_time", [5, 17]),
        ("fact_order", [6, 7]),
    ],
)
def test_empty_table_fails_expected_checks(spark, table, failed):
    tables = make_one_row_star(spark)
    assert get_failed_checks(spark, tables | {table: tables[table].limit(0)}) == failed


def test_row_count_must_exceed_volume_threshold(spark):
    assert get_failed_checks(spark, make_one_row_star(spark), volume_threshold=1) == [7]


@pytest.mark.parametrize(
    ("column", "value", "failed"),
    [
        ("customer_key", "NULL", 8),
        ("product_key", "NULL", 9),
        ("seller_key", "NULL", 10),
        ("order_date_key", "NULL", 11),
        ("customer_location_key", "2", 12),
        ("seller_location_key", "2", 13),
        ("price", "-0.01", 14),
        ("freight_value", "-0.01", 15),
        ("review_score", "0.9", 16),
        ("review_score", "5.1", 16),
        ("order_date_key", "2", 17),
    ],
)
def test_invalid_fact_value_fails_expected_check(spark, column, value, failed):
    assert get_failed_checks(spark, make_one_row_star(spark, **{column: value})) == [
        failed
    ]


def test_missing_table_or_column_fails_only_dependent_checks(spark):
    tables = make_one_row_star(spark)
    tables["fact_order"] = tables["fact_order"].drop("price")
    del tables["dim_seller"]
    results = run_checks(spark, tables, standard_checks(0))
    failed = [
        (result.check_no, result.observed) for result in results if not result.passed
    ]
    assert failed == [(3, None), (14, None)]


def test_missing_warehouse_fails_every_check(spark, tmp_path):
    assert get_failed_check_numbers(check_warehouse(spark, str(tmp_path))) == list(
        range(1, 18)
    )
