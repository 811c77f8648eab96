"""Test the daily job and CLI end to end, from CSV files to published views."""

import pytest

from cartlake.cli import main
from cartlake.plans import daily
from cartlake.plans.daily import (
    Folders,
    pending_dates,
    run_daily,
    run_dates,
    summarize_run,
)
from cartlake.plans.publish import load_check_publish
from cartlake.warehouse.publication import published_as_of
from cartlake.warehouse.quality import CheckResult, results_frame
from cartlake.warehouse.store import Warehouse
from tests.archives import (
    DAY_1,
    DAY_2,
    DAY_3,
    combine_archives,
    make_sale,
    write_deliveries,
)

CLEAN_THEN_INVALID_SCORE = combine_archives(
    make_sale(DAY_1), make_sale(DAY_2, "o2", without=["geolocation"], review_score="9")
)
STAGES = [
    "ingest_bronze",
    "build_silver",
    "build_gold",
    "load_warehouse",
    "check_and_record",
    "refresh_warehouse_views",
]


def test_failed_check_keeps_loaded_data_but_skips_view_refresh(spark, tmp_path):
    folders = Folders.under(str(tmp_path))
    write_deliveries(tmp_path / "raw", CLEAN_THEN_INVALID_SCORE)

    def run_daily_command(day) -> tuple:
        exit_code = main(
            [
                "daily",
                f"--root-dir={tmp_path}",
                f"--day={day}",
                "--volume-threshold=0",
                "--retry-delay=0",
            ]
        )
        return exit_code, summarize_run(spark, folders, day)

    assert (
        run_daily_command(DAY_1)
        == run_daily_command(DAY_1)
        == (0, (DAY_1, 9, 9, 1, 1, 0, True, 12.5))
    )
    assert run_daily_command(DAY_2) == (1, (DAY_2, 8, 8, 1, 2, 1, False, None))
    assert published_as_of(Warehouse(spark, folders.warehouse)) == DAY_1


def test_catch_up_processes_each_delivered_date_once(spark, tmp_path, caplog):
    write_deliveries(tmp_path / "raw", CLEAN_THEN_INVALID_SCORE)
    command = ["catch-up", f"--root-dir={tmp_path}", "--volume-threshold=0"]
    assert main(command) == 1
    assert f"checks failed after loading {DAY_2}" in caplog.text
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (published_as_of(warehouse), warehouse["fact_order"].count()) == (DAY_1, 2)
    assert main(command) == 0
    assert Warehouse(spark, warehouse.folder).version == warehouse.version


def test_date_is_pending_until_views_are_published(spark, tmp_path):
    folders = Folders.under(str(tmp_path))
    write_deliveries(tmp_path / "raw", CLEAN_THEN_INVALID_SCORE)
    warehouse = Warehouse(spark, folders.warehouse)
    warehouse.check_log.replace_slice(
        DAY_1, results_frame(spark, [CheckResult(1, "any", 1, True)])
    )
    assert pending_dates(spark, folders) == [DAY_1, DAY_2]
    warehouse.notes["views.as_of"] = DAY_3.isoformat()
    warehouse.commit()
    assert pending_dates(spark, folders) == [DAY_2]


def test_readers_see_last_validated_snapshot(spark, archive_dir):
    runs = load_check_publish(spark, archive_dir(CLEAN_THEN_INVALID_SCORE))
    assert runs.collect() == [
        (DAY_1, "", DAY_1, 1, 10.0),
        (DAY_2, "16", DAY_1, 1, 10.0),
    ]


def test_stages_can_run_individually(spark, tmp_path):
    write_deliveries(tmp_path / "raw", make_sale(DAY_1))

    def make_dir_arg(layer: str) -> str:
        return f"--{layer}-dir={tmp_path / layer}"

    assert (
        main(["bronze", make_dir_arg("raw"), make_dir_arg("bronze"), f"--day={DAY_1}"])
        == 0
    )
    assert (
        main(
            ["silver", make_dir_arg("bronze"), make_dir_arg("silver"), f"--day={DAY_1}"]
        )
        == 0
    )
    assert (
        main(["gold", make_dir_arg("silver"), make_dir_arg("gold"), f"--day={DAY_1}"])
        == 0
    )
    assert main(["load", make_dir_arg("gold"), make_dir_arg("warehouse")]) == 0
    assert main(["check", make_dir_arg("warehouse")]) == 1
    assert main(["check", make_dir_arg("warehouse"), "--volume-threshold=0"]) == 0
    assert main(["views", make_dir_arg("warehouse"), "--as-of=2024-12-25"]) == 0
    assert spark.sql(
        "SELECT recency_days, rfm_segment FROM vw_customer_rfm"
    ).collect() == [(5, "111")]


def test_cli_lists_queries_and_writes_results(spark, archive_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "payment_reconciliation" in capsys.readouterr().out
    dir_args = [
        f"--data-dir={archive_dir(make_sale(DAY_1))}",
        f"--output-dir={tmp_path}/out",
    ]
    assert main(["query", "payment_reconciliation", *dir_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [
        ("o1", 12.5, 12.5, 0.0, "matched")
    ]


def record_stages(monkeypatch, gold_failures: int) -> list[str]:
    """Stub all stages and return the call log. The first ``gold_failures`` calls to ``build_gold`` fail."""
    calls = []
    for name in STAGES:

        def stub_stage(*args, name=name, **kwargs) -> list:
            calls.append(name)
            if name == "build_gold" and calls.count(name) <= gold_failures:
                raise OSError("storage is away")
            return []

        monkeypatch.setattr(daily, name, stub_stage)
    return calls


def test_failed_stage_is_retried_once(spark, monkeypatch):
    calls = record_stages(monkeypatch, gold_failures=1)
    assert run_daily(
        spark, Folders.under("unused"), DAY_1, retry_delay=0
    ).views_refreshed
    assert calls == STAGES[:3] + STAGES[2:]


def test_failed_retry_skips_downstream_stages(spark, monkeypatch):
    calls = record_stages(monkeypatch, gold_failures=2)
    with pytest.raises(OSError):
        run_daily(spark, Folders.under("unused"), DAY_1, retry_delay=0)
    assert calls == [*STAGES[:3], "build_gold"]


def test_current_date_completes_when_next_date_ingestion_fails(spark, monkeypatch):
    def stub_ingest_bronze(spark, raw_dir, bronze_dir, day) -> None:
        if day == DAY_2:
            raise OSError("storage is away")

    calls = record_stages(monkeypatch, gold_failures=0)
    monkeypatch.setattr(daily, "ingest_bronze", stub_ingest_bronze)
    monkeypatch.setattr(
        daily, "summarize_run", lambda spark, folders, day: calls.append(day)
    )
    with pytest.raises(OSError):
        run_dates(spark, Folders.under("unused"), [DAY_3, DAY_1, DAY_2], retry_delay=0)
    assert calls == [*STAGES[1:], DAY_1]
