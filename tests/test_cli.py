"""Test CLI commands that operate on the bronze layer or a persisted warehouse."""

import shutil
from pathlib import Path

import pytest

from cartlake.cli import main
from tests.archives import DAY_1, DAY_2, combine_archives, make_sale, write_deliveries

SHIPPED_THEN_DELIVERED = combine_archives(
    make_sale(DAY_1, order_status="shipped", without=["order_review"]),
    make_sale(
        DAY_2, order_delivered_customer_date="2025-01-05", without=["order_review"]
    ),
)
DECEMBER = (2024, 12, "December", 1, 1, 12.5, 12.5)


def ingest(lake: Path, day) -> None:
    assert (
        main(
            [
                "bronze",
                f"--raw-dir={lake}/raw",
                f"--bronze-dir={lake}/bronze",
                f"--day={day}",
            ]
        )
        == 0
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Path:
    """Create a lake with two dates ingested into ``bronze`` and backfilled into ``warehouse``."""
    lake_dir = tmp_path_factory.mktemp("lake")
    write_deliveries(lake_dir / "raw", SHIPPED_THEN_DELIVERED)
    for day in (DAY_1, DAY_2):
        ingest(lake_dir, day)
    assert (
        main(
            [
                "backfill",
                f"--data-dir={lake_dir}/bronze",
                f"--warehouse-dir={lake_dir}/warehouse",
            ]
        )
        == 0
    )
    return lake_dir


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a helper that runs a command with a temporary ``--output-dir`` and collects its output rows."""

    def run_command(*args: str) -> list:
        output_dir = tmp_path_factory.mktemp("output") / "rows"
        assert main([*args, f"--output-dir={output_dir}"]) == 0
        return spark.read.parquet(str(output_dir)).collect()

    return run_command


@pytest.mark.parametrize("layer", ["bronze", "warehouse"])
def test_query_runs_on_bronze_and_warehouse(lake, result_of, layer):
    assert result_of("query", "monthly_revenue", f"--data-dir={lake / layer}") == [
        DECEMBER
    ]


def test_profile_reports_column_stats_or_row_counts(lake, result_of):
    bronze_arg = f"--bronze-dir={lake}/bronze"
    assert ("order", DAY_1, "order_status", 1, 0, 1, len("shipped")) in result_of(
        "profile", bronze_arg
    )
    assert ("order", DAY_1, 1) in result_of("profile", bronze_arg, "--sizes-only")


def test_query_settings_can_be_listed_and_overridden(lake, result_of, capsys):
    assert main(["list", "customer_rfm"]) == 0
    assert "--set as_of=" in capsys.readouterr().out
    (customer,) = result_of(
        "query",
        "customer_rfm",
        f"--data-dir={lake}/warehouse",
        "--set=as_of=2024-12-23",
    )
    assert customer.recency_days == 3


def test_bronze_stream_resumes_with_next_date(spark, tmp_path, result_of):
    write_deliveries(tmp_path / "raw", {"order": SHIPPED_THEN_DELIVERED["order"]})
    dir_args = [f"--data-dir={tmp_path}/bronze", f"--store-dir={tmp_path}/statuses"]
    ingest(tmp_path, DAY_1)
    (initial_row,) = result_of("query", "stream_order_status", *dir_args)
    assert initial_row == ("o1", 1, "shipped", "shipped", 0, None, False)
    ingest(tmp_path, DAY_2)
    (updated_row,) = result_of("query", "stream_order_status", *dir_args)
    assert updated_row == ("o1", 2, "shipped", "delivered", 1, DAY_2, False)


def test_repaired_data_is_queryable_after_deleting_expired_files(
    lake, result_of, capsys
):
    warehouse_arg = f"--warehouse-dir={lake}/warehouse"
    statement = "SELECT delivered_date_key FROM fact_order"
    assert result_of("sql", statement, warehouse_arg) == [(None,)]
    assert main(["repair", f"--data-dir={lake}/bronze", warehouse_arg]) == 0
    assert main(["expired-folders", warehouse_arg]) == 0
    assert capsys.readouterr().out == ""
    assert main(["expired-folders", warehouse_arg, "--versions-kept=1"]) == 0
    expired_dirs = capsys.readouterr().out.splitlines()
    assert expired_dirs
    for path in expired_dirs:
        shutil.rmtree(path)
    assert result_of("sql", statement, warehouse_arg) == [(20250105,)]


def test_published_views_can_be_queried(lake, result_of):
    warehouse_arg = f"--warehouse-dir={lake}/warehouse"
    assert main(["views", warehouse_arg]) == 0
    assert result_of("sql", "SELECT * FROM vw_monthly_revenue", warehouse_arg) == [
        DECEMBER
    ]


def test_command_cleans_up_scratch_tables(spark, lake, result_of):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    assert len(result_of("query", "customer_rfm", f"--data-dir={lake}/warehouse")) == 1
    assert set(checkpoint_dir.glob("*/*")) == paths_before


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["list", "wishlist"], "there is no query wishlist"),
        (
            ["query", "monthly_revenue", "--data-dir=in", "--store-dir=out"],
            "stores nothing",
        ),
        (
            ["query", "monthly_revenue", "--data-dir=in", "--set=places=5"],
            "has no setting places",
        ),
        (["query", "customer_rfm", "--data-dir=in", "--set=as_of=today"], "today"),
        (["daily", "--root-dir=lake", "--day=yesterday"], "--day"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
