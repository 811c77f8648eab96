"""Builders for small test archives and CSV deliveries. All values, including corrupt ones, are synthetic."""

import csv
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.entities import INGESTION_DATE, ENTITIES
from cartlake.functions.typed import BIGINT, INT, MONEY, DOUBLE, TEXT, TIMESTAMP

DAY_1 = date(2025, 1, 1)
DAY_2 = date(2025, 2, 1)
DAY_3 = date(2025, 3, 10)

Archive = Mapping[str, Sequence[dict]]

_EDGE_CASE_NUMBERS = [
    "",
    " 3 ",
    "3.7",
    "-.5",
    "+2",
    "02",
    "12,50",
    "$5",
    "NaN",
    "1d",
    "-4",
    "99999999999",
    "19.905",
]
_EDGE_CASE_VALUES = {
    TEXT: ["", " ", "Ünï", "x" * 101, 'a,"b"\nc\\'],
    INT: _EDGE_CASE_NUMBERS,
    BIGINT: _EDGE_CASE_NUMBERS,
    MONEY: _EDGE_CASE_NUMBERS,
    DOUBLE: _EDGE_CASE_NUMBERS,
    TIMESTAMP: [
        "",
        "soon",
        "2025-02-30",
        "31/01/2025",
        "2024-12-31",
        " 2024-03-10T02:30:00 ",
        "1500-01-01 00:00:00",
    ],
}


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    column_names = (
        ENTITIES[table].columns
        if table in ENTITIES
        else ("file_path", "entity", "content")
    )
    schema = pa.schema(
        [*((name, pa.string()) for name in column_names), (INGESTION_DATE, pa.date32())]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_archive(output_dir: Path, archive: Archive) -> str:
    """Write all ten raw tables. Missing tables are written empty and missing columns are null."""
    for table in (*ENTITIES, "csv_upload"):
        write_table(output_dir / f"raw_{table}.parquet", table, archive.get(table, ()))
    return str(output_dir)


def write_deliveries(raw_dir: Path, archive: Archive) -> str:
    for entity, rows in archive.items():
        for day in {row[INGESTION_DATE] for row in rows}:
            partition_dir = raw_dir / entity / f"{INGESTION_DATE}={day}"
            partition_dir.mkdir(parents=True, exist_ok=True)
            with open(
                partition_dir / "part.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(
                    file,
                    ENTITIES[entity].columns,
                    extrasaction="ignore",
                    lineterminator="\n",
                )
                writer.writeheader()
                writer.writerows(row for row in rows if row[INGESTION_DATE] == day)
    return str(raw_dir)


def make_sale(
    day: date, order_id: str = "o1", without: Sequence[str] = (), **changes: str | None
) -> Archive:
    """Build a valid single-item order with one row per entity, excluding the entities in ``without``."""
    values = {
        "order_id": order_id,
        "order_item_id": "1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-12-20 10:00:00",
        "customer_id": "c1",
        "customer_unique_id": "u1",
        "seller_id": "s1",
        "product_id": "p1",
        "price": "10.00",
        "freight_value": "2.50",
        "payment_sequential": "1",
        "payment_type": "voucher",
        "payment_installments": "1",
        "payment_value": "12.50",
        "review_id": "r1",
        "review_score": "5",
        "product_category_name": "livros",
        "product_category_name_english": "books",
        "customer_zip_code_prefix": "00001",
        "seller_zip_code_prefix": "00001",
        "geolocation_zip_code_prefix": "00001",
        "geolocation_lat": "1.5",
        "geolocation_lng": "2.5",
    } | changes
    return {
        name: [
            {column: values.get(column) for column in entity.columns}
            | {INGESTION_DATE: day}
        ]
        for name, entity in ENTITIES.items()
        if name not in without
    }


def combine_archives(*archives: Archive) -> Archive:
    return {
        name: [row for archive in archives for row in archive.get(name, ())]
        for name in ENTITIES
    }


def make_messy_archive(seed: int = 0) -> Archive:
    """Generate three batches with low-cardinality ids and many duplicates, conflicts, ties, late parents and nulls."""
    rng = Random(seed)

    def random_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.1 else rng.randrange(cardinality)}"

    def random_timestamp() -> str:
        start = datetime(2024, 12, 1) + timedelta(
            days=rng.choice([0, 1, 6, 7, 27, 28, 30, 31, 45, 70])
        )
        return str(
            start
            + timedelta(minutes=15 * rng.randrange(10), seconds=rng.choice([0, 0, 1]))
        )

    def random_typical_value(column: str, column_type) -> str:
        id_cardinalities = {
            "order_id": 110,
            "customer_id": 90,
            "customer_unique_id": 150,
            "product_id": 40,
            "seller_id": 14,
            "review_id": 90,
        }
        if column in id_cardinalities:
            return random_id(column[0], id_cardinalities[column])
        if "zip" in column:
            return random_id("0", 40)
        if column == "order_status":
            return rng.choice(
                ["delivered"] * 5 + ["shipped", "canceled", "unavailable", "Delivered"]
            )
        if "city" in column:
            return rng.choice(
                [
                    "São João",
                    "sao-joao",
                    " SAO  JOAO ",
                    "Sa\u0303o Joa\u0303o",
                    "Belém",
                    "-",
                ]
            )
        if column_type in (INT, BIGINT):
            return str(rng.randint(1, 5))
        if column_type is MONEY:
            return rng.choice(["0", "10.00", "10.01", f"{rng.uniform(0, 99):.2f}"])
        if column_type is DOUBLE:
            return f"{rng.uniform(-100, 100):.3f}"
        return (
            random_timestamp()
            if column_type is TIMESTAMP
            else random_id(column[-4:], 6)
        )

    def random_value(column: str, column_type) -> str | None:
        draw = rng.random()
        if draw < 0.04:
            return None
        return (
            rng.choice(_EDGE_CASE_VALUES[column_type])
            if draw < 0.1
            else random_typical_value(column, column_type)
        )

    row_counts = {
        "order": 260,
        "order_item": 700,
        "customer": 200,
        "seller": 30,
        "product": 90,
        "category_translation": 16,
    }
    archive = {}
    for name, entity in ENTITIES.items():
        rows = [
            {
                column: random_value(column, column_type)
                for column, column_type in entity.columns.items()
            }
            | {
                INGESTION_DATE: rng.choice(
                    [DAY_1, DAY_3] if name == "geolocation" else [DAY_1, DAY_2, DAY_3]
                )
            }
            for _ in range(row_counts.get(name, 300))
        ]
        redelivered_rows = [
            row | {INGESTION_DATE: DAY_3} for row in rng.sample(rows, len(rows) // 8)
        ]
        archive[name] = rows + rng.sample(rows, len(rows) // 8) + redelivered_rows
    return archive
