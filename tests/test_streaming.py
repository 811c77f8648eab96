"""Test that streaming results match their batch definitions regardless of arrival order, batching and restarts."""

import shutil
from collections.abc import Callable
from operator import itemgetter
from random import Random
from typing import NamedTuple

import pytest

from cartlake.definitions import get_query_sql
from cartlake.functions.exact import cast_decimals_to_double
from cartlake.sources.extracts import Extracts
from cartlake.sources.versions import TableSet
from cartlake.streaming import dimensions, fact, increments, orders, sessions, totals
from cartlake.streaming.increments import run_available_now
from tests.archives import (
    DAY_1,
    DAY_2,
    combine_archives,
    make_messy_archive,
    make_sale,
    write_table,
)
from tests.compare import assert_matches_sql, run_sql


class StreamSpec(NamedTuple):
    """A stream's writer factory, source entities and result reader."""

    make_writer: Callable
    entities: list[str]
    result: Callable
    needs_rest: bool = False


STREAMS = {
    "stream_dim_customer": StreamSpec(
        dimensions.customer_writer, ["customer"], dimensions.CUSTOMERS.read
    ),
    "stream_location_centroids": StreamSpec(
        dimensions.location_writer, ["geolocation"], dimensions.location_centroids
    ),
    "stream_warehouse_fact": StreamSpec(
        fact.fact_writer, ["order_item"], fact.streamed_fact, needs_rest=True
    ),
    "stream_order_status": StreamSpec(
        orders.status_writer, ["order"], orders.STATUSES.read
    ),
    "stream_order_payment_match": StreamSpec(
        orders.payment_match_writer, ["order", "order_payment"], orders.MATCHES.read
    ),
    "stream_monthly_revenue": StreamSpec(
        totals.revenue_writer, ["order"], itemgetter("monthly_revenue"), needs_rest=True
    ),
    "stream_hourly_orders": StreamSpec(
        totals.hourly_writer, ["order"], itemgetter("hourly_orders")
    ),
    "stream_purchase_sessions": StreamSpec(
        sessions.session_writer, ["order"], sessions.purchase_sessions, needs_rest=True
    ),
}


class StreamHarness:
    """Write input files for a stream and run it from its persisted state."""

    def __init__(self, spark, name: str, base_dir, static_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.stream = STREAMS[name]
        self.at_rest = [Extracts(spark, static_dir)] if self.stream.needs_rest else []
        self.files = 0

    def drop(self, entity: str, rows: list[dict]) -> None:
        self.files += 1
        write_table(
            self.folder / f"raw_{entity}.parquet" / f"{self.files}.parquet",
            entity,
            rows,
        )

    def run(self, source=None):
        extracts = Extracts(self.spark, str(source or self.folder))
        sources = [
            extracts.stream(entity, files_per_increment=1)
            for entity in self.stream.entities
        ]
        run_available_now(
            self.stream.make_writer(*sources, *self.at_rest, f"{self.folder}/state")
        )
        return cast_decimals_to_double(self.stream.result(self.tables()))

    def tables(self) -> TableSet:
        return TableSet(self.spark, f"{self.folder}/state")


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_post_commit_crash(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(increments, "INCREMENTS_PER_FOLD", 1)
    harness = StreamHarness(spark, name, tmp_path, messy_dir)
    for entity in harness.stream.entities:
        rows = make_messy_archive()[entity]
        Random(6).shuffle(rows)
        for offset in range(3):
            harness.drop(entity, rows[offset::3])

    def commit_then_fail(tables: TableSet, original_commit=TableSet.commit) -> None:
        original_commit(tables)
        if tables.notes.get("increment") == 1:
            raise OSError("lost power")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost power"):
        patch.setattr(TableSet, "commit", commit_then_fail)
        harness.run()
    assert_matches_sql(harness.run(), messy_dir, get_query_sql(name))
    if name == "stream_warehouse_fact":
        _, expected_rejects = run_sql(
            messy_dir, get_query_sql("warehouse_fact_rejects")
        )
        assert fact.REJECTS.read(harness.tables()).count() == len(expected_rejects)


@pytest.mark.parametrize(
    "name",
    ["stream_location_centroids", "stream_warehouse_fact", "stream_hourly_orders"],
)
def test_checkpoint_loss_does_not_double_count(spark, messy_dir, tmp_path, name):
    original, restored = (
        StreamHarness(spark, name, tmp_path / subdir, messy_dir) for subdir in "ab"
    )
    (entity,) = original.stream.entities
    original.drop(entity, make_messy_archive()[entity][::2])
    original.run()
    shutil.copytree(
        original.folder / "state",
        restored.folder / "state",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    original.drop(entity, make_messy_archive()[entity][1::2])
    assert_matches_sql(
        restored.run(source=original.folder), messy_dir, get_query_sql(name)
    )
    if name == "stream_warehouse_fact":
        _, expected_rejects = run_sql(
            messy_dir, get_query_sql("warehouse_fact_rejects")
        )
        assert fact.REJECTS.read(restored.tables()).count() == len(expected_rejects)


@pytest.mark.parametrize("name", STREAMS)
def test_micro_batch_skips_state_for_unrelated_keys_and_times(
    spark, archive_dir, tmp_path, monkeypatch, name
):
    overrides = {"order_purchase_timestamp": "2023-01-01", "geolocation_lng": "0"}
    unique_keys = (
        {
            "customer_id": str(n),
            "customer_unique_id": str(n),
            "geolocation_lat": f"0.{n}1",
        }
        for n in range(200)
    )
    history = combine_archives(
        *(
            make_sale(DAY_1, keys["customer_id"], **keys, **overrides)
            for keys in unique_keys
        )
    )
    harness = StreamHarness(
        spark, name, tmp_path, archive_dir(combine_archives(history, make_sale(DAY_2)))
    )
    reads = []

    def spy_read(tables: TableSet, *args, original_read=TableSet._read):
        reads.append(original_read(tables, *args))
        return reads[-1]

    for archive in (history, make_sale(DAY_2)):
        for entity in harness.stream.entities:
            harness.drop(entity, archive[entity])
        harness.run()
        monkeypatch.setattr(TableSet, "_read", spy_read)
    *batch_reads, _result_read = reads
    assert all(df.count() <= 2 for df in batch_reads)


def test_cancellation_retracts_monthly_revenue_after_pre_commit_crash(
    spark, archive_dir, tmp_path, monkeypatch
):
    harness = StreamHarness(
        spark, "stream_monthly_revenue", tmp_path, archive_dir(make_sale(DAY_1))
    )
    harness.drop("order", make_sale(DAY_1)["order"])
    assert harness.run().collect() == [(2024, 12, 1, 1, 12.5)]
    harness.drop("order", make_sale(DAY_2, order_status="canceled")["order"])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(TableSet, "commit", lambda tables: 1 / 0)
        harness.run()
    assert harness.tables()["monthly_revenue"].count() == 1
    assert harness.run().collect() == []


def test_restore_without_checkpoint_loses_no_rows(spark, tmp_path):
    original, restored = (
        StreamHarness(spark, "stream_dim_customer", tmp_path / subdir, "unused")
        for subdir in "ab"
    )
    original.drop("customer", make_sale(DAY_1)["customer"])
    original.run()
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    shutil.copytree(
        original.folder / "state", restored.folder / "state", ignore=ignore_checkpoint
    )
    restored.drop("customer", make_sale(DAY_2, customer_id="c2")["customer"])
    assert sorted(row.customer_id for row in restored.run().collect()) == ["c1", "c2"]


def test_customer_update_preserves_surrogate_key(spark, tmp_path):
    harness = StreamHarness(spark, "stream_dim_customer", tmp_path, "unused")
    harness.drop("customer", make_sale(DAY_1)["customer"])
    key = harness.run().first().customer_key
    harness.drop(
        "customer",
        make_sale(DAY_2, customer_unique_id=None)["customer"]
        + make_sale(DAY_2, customer_id="c0")["customer"],
    )
    assert harness.run().filter(f"customer_key = {key}").collect() == [
        (key, "c1", None, "00001", DAY_2)
    ]


def test_late_order_merges_two_sessions(spark, archive_dir, tmp_path):
    def make_order(order_id: str, time: str) -> list[dict]:
        return make_sale(
            DAY_1, order_id, order_purchase_timestamp=f"2024-12-20 {time}"
        )["order"]

    harness = StreamHarness(
        spark, "stream_purchase_sessions", tmp_path, archive_dir(make_sale(DAY_1))
    )
    harness.drop(
        "order",
        make_order("a", "10:00:00")
        + make_order("a", "11:00:00")
        + make_order("b", "11:30:01"),
    )
    assert harness.run().count() == 3
    harness.drop("order", make_order("c", "10:30:00"))
    actual = [
        (f"{row.session_start:%X}", f"{row.session_end:%X}", row.order_count)
        for row in harness.run().collect()
    ]
    assert sorted(actual) == [("10:00:00", "11:00:00", 2), ("11:30:01", "11:30:01", 1)]
