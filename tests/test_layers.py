"""File-based tests for the bronze, silver and gold jobs. The malformed files are synthetic."""

import gzip
from pathlib import Path

import pytest

from cartlake.entities import ENTITIES, MissingColumnsError
from cartlake.layers.audits import reconcile_items, quarantine_cast_failures
from cartlake.layers.bronze import import_extracts, ingest_bronze, profile_bronze
from cartlake.layers.drift import silver_null_drift
from cartlake.layers.gold import build_gold, read_gold
from cartlake.layers.silver import backfill_silver, build_silver
from cartlake.parallel import WORKERS
from cartlake.sources.extracts import Extracts
from tests.archives import (
    DAY_1,
    DAY_2,
    combine_archives,
    make_messy_archive,
    make_sale,
    write_deliveries,
)
from tests.compare import assert_same_rows, collect_rows

ENTITY = "category_translation"
NAMES = list(ENTITIES[ENTITY].columns)
HEADER = ",".join(NAMES)


@pytest.fixture
def deliver(spark, tmp_path, tmp_path_factory):
    """Provide a function that ingests category translation files and returns the bronze table."""

    def ingest_files(day, file_contents: dict[str, str]):
        raw_dir = tmp_path_factory.mktemp("raw")
        for name, text in file_contents.items():
            path = raw_dir / ENTITY / f"ingestion_date={day}" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        ingest_bronze(spark, str(raw_dir), str(tmp_path), day, ENTITY)
        return spark.read.parquet(str(tmp_path / ENTITY))

    return ingest_files


def list_subdirs(path: Path) -> list[str]:
    return sorted(child.name for child in path.glob("*") if child.is_dir())


def test_each_file_is_parsed_with_its_own_header(deliver):
    bronze_df = deliver(
        DAY_1,
        {
            "marked [1].csv": f'\ufeff"{NAMES[0]}",{NAMES[1]}\r\n a ,"x,""y"""\r\n\r\nb,""',
            "swapped.csv": f"{NAMES[1]},note.1,{NAMES[0]},{NAMES[0]}\nbooks,extra,livros,again\nshort\n",
            "packed.csv.gz": f'\n{HEADER}\n"two\nlines",back\\slash,surplus\n',
            "empty.csv": "",
        },
    )
    assert bronze_df.columns == [*NAMES, "note.1", "processed_at", "batch_ingest_date"]
    assert_same_rows(
        collect_rows(bronze_df.select(*NAMES, "`note.1`")),
        [
            (" a ", 'x,"y"', None),
            ("b", None, None),
            ("livros", "books", "extra"),
            (None, "short", None),
            ("two\nlines", "back\\slash", None),
        ],
    )


def test_bronze_preserves_edge_case_strings(spark, tmp_path):
    reviews = [
        row
        for row in make_messy_archive()["order_review"]
        if row["ingestion_date"] == DAY_1
    ]
    reviews += [
        {"ingestion_date": DAY_1, "review_id": text}
        for text in [
            "#1",
            "a\r\nb",
            '\0"',
            '\\"',
            '"',
            "😀",
            "null",
            "z" * 200_000,
            None,
        ]
    ]
    ingest_bronze(
        spark,
        write_deliveries(tmp_path / "raw", {"order_review": reviews}),
        str(tmp_path / "bronze"),
        DAY_1,
    )
    columns = list(ENTITIES["order_review"].columns)
    bronze_df = spark.read.parquet(str(tmp_path / "bronze" / "order_review")).select(
        columns
    )
    assert_same_rows(
        collect_rows(bronze_df),
        [tuple(row.get(name) or None for name in columns) for row in reviews],
    )


def test_redelivery_overwrites_only_its_date_partition(
    spark, deliver, tmp_path, caplog
):
    initial_rows = deliver(DAY_1, {"a.csv": f"{HEADER}\na,1"}).collect()
    deliver(DAY_2, {"a.csv": f"{HEADER}\nb,2\nc,3"})
    assert deliver(DAY_2, {"a.csv": f"{HEADER}\ndd,"}).count() == 2
    assert deliver(DAY_2, {}).count() == 2
    assert "no delivery" in caplog.text
    profile_df = profile_bronze(spark, str(tmp_path)).filter(
        f"batch_ingest_date = '{DAY_2}'"
    )
    assert sorted(profile_df.collect()) == [
        (ENTITY, DAY_2, NAMES[0], 1, 0, 1, 2),
        (ENTITY, DAY_2, NAMES[1], 1, 1, 0, 0),
    ]
    assert deliver(DAY_2, {"a.csv": HEADER}).collect() == initial_rows


def test_missing_column_raises_before_overwriting_data(spark, deliver, tmp_path):
    initial_rows = deliver(DAY_1, {"a.csv": f"{HEADER}\na,1"}).collect()
    with pytest.raises(MissingColumnsError, match=f"b.csv .* {NAMES[1]}"):
        deliver(DAY_1, {"a.csv": f"{HEADER}\nb,2", "b.csv": f"{NAMES[0]}\nc"})
    assert spark.read.parquet(str(tmp_path / ENTITY)).collect() == initial_rows


def test_bronze_rejects_unknown_entity(spark, tmp_path):
    with pytest.raises(ValueError, match="wishlist"):
        ingest_bronze(spark, str(tmp_path), str(tmp_path), DAY_1, "wishlist")


def test_silver_builds_only_requested_date_and_known_entities(
    spark, tmp_path, archive_dir, caplog
):
    bronze_dir = str(tmp_path / "bronze")
    silver_dir = tmp_path / "silver"
    import_extracts(
        Extracts(
            spark,
            archive_dir(combine_archives(make_sale(DAY_1), make_sale(DAY_2))),
            ["order", "seller"],
        ),
        bronze_dir,
    )
    assert build_silver(spark, bronze_dir, str(silver_dir), DAY_1, "wishlist") == []
    assert "nothing to build" in caplog.text
    assert build_silver(
        spark, bronze_dir, str(silver_dir), DAY_1, "wishlist, seller"
    ) == ["seller"]
    initial_rows = spark.read.parquet(str(silver_dir / "seller")).collect()
    for _ in range(2):
        build_silver(spark, bronze_dir, str(silver_dir), DAY_2, "seller")
    final_rows = (
        spark.read.parquet(str(silver_dir / "seller"))
        .orderBy("batch_ingest_date")
        .collect()
    )
    assert (
        list_subdirs(silver_dir) == ["seller"]
        and len(final_rows) == 2
        and final_rows[:1] == initial_rows
    )


@pytest.mark.parametrize("workers", [1, WORKERS])
def test_silver_drops_extra_columns_and_fails_on_missing_column(
    spark, tmp_path, workers
):
    for entity in (ENTITY, "seller"):
        bronze_df = spark.range(1).selectExpr(
            *(f"'x' AS {name}" for name in [*NAMES, "extra"])
        )
        bronze_df.write.parquet(f"{tmp_path}/bronze/{entity}/batch_ingest_date={DAY_1}")
    with pytest.raises(MissingColumnsError, match="seller_id"):
        build_silver(
            spark,
            f"{tmp_path}/bronze",
            f"{tmp_path}/silver",
            DAY_1,
            f"{ENTITY},seller,order",
            workers,
        )
    assert [path.parent.name for path in tmp_path.glob("silver/*/*")] == [ENTITY]
    silver_df = spark.read.parquet(f"{tmp_path}/silver/{ENTITY}")
    assert silver_df.columns == [*NAMES, "processed_at", "batch_ingest_date"]


@pytest.mark.parametrize("workers", [1, WORKERS])
def test_gold_overwrites_selected_tables_and_stops_on_failure(
    spark, tmp_path, archive_dir, workers
):
    silver_dir = f"{tmp_path}/silver"
    gold_dir = f"{tmp_path}/gold"
    extracts = Extracts(
        spark,
        archive_dir(
            combine_archives(
                make_sale(DAY_1), make_sale(DAY_2, seller_id="s2", customer_id="c2")
            )
        ),
    )
    for entity in ("seller", "customer"):
        backfill_silver(extracts, entity, silver_dir)
    backfill_silver(extracts.of_date(DAY_1), "order", silver_dir)
    build_gold(
        spark, silver_dir, gold_dir, DAY_1, "dim_seller,dim_customer,dim_wish,dim_time"
    )
    corrupt_partition_dir = Path(silver_dir, "order", f"batch_ingest_date={DAY_2}")
    corrupt_partition_dir.mkdir(parents=True)
    (corrupt_partition_dir / "part.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="part.parquet"):
        build_gold(
            spark,
            silver_dir,
            gold_dir,
            DAY_2,
            "dim_seller,dim_time,dim_customer",
            workers,
        )
    assert read_gold(spark, gold_dir, "dim_time").select("date_key").collect() == [
        (20241220,)
    ]
    assert read_gold(spark, gold_dir, "dim_seller").select("seller_id").collect() == [
        ("s2",)
    ]
    assert read_gold(spark, gold_dir, "dim_customer").select(
        "customer_id"
    ).collect() == [("c1",)]


def test_null_drift_flags_only_affected_column(spark, archive_dir):
    batches = [make_sale(DAY_1)] * 20 + [make_sale(DAY_2, price="10,00")] * 20
    drift_df = silver_null_drift(spark, archive_dir(combine_archives(*batches))).filter(
        "is_drift"
    )
    assert [row[:3] for row in drift_df.collect()] == [("order_item", DAY_2, "price")]


def test_quarantines_cast_failures_and_dropped_items(spark, tmp_path, archive_dir):
    extracts = Extracts(
        spark,
        archive_dir(
            combine_archives(
                make_sale(DAY_1), make_sale(DAY_1, "o2", price="$5", order_item_id="")
            )
        ),
    )
    quarantine_cast_failures(extracts, f"{tmp_path}/values")
    quarantined_df = spark.read.parquet(f"{tmp_path}/values/order_item")
    failures_df = quarantined_df.select("order_id", "price", "failed_columns")
    assert failures_df.collect() == [("o2", "$5", ["order_item_id", "price"])]
    reconcile_items(extracts, f"{tmp_path}/items")
    dropped_df = spark.read.parquet(f"{tmp_path}/items")
    assert dropped_df.select("order_id", "outcome").collect() == [("o2", "bad_price")]
