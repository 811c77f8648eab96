"""Star schema storage: six versioned tables with surrogate key generation."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when

from cartlake.entities import INGESTION_DATE
from cartlake.operators.joins import lookup, split_by_keys
from cartlake.operators.merge import (
    FIRST_LOADED,
    LAST_LOADED,
    apply_updates,
    compute_updates,
    with_surrogate_keys,
)
from cartlake.sources.scratch import materialize_measured, observed, temporary_scratch
from cartlake.sources.slices import DatedTable
from cartlake.sources.versions import TableSet
from cartlake.tables import COMPRESSION, CREATED_AT, FACT, TABLES, Table


class UpsertCounts(NamedTuple):
    """The number of source keys that an upsert inserted, updated or left unchanged."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0


class Warehouse(TableSet):
    """A star schema stored in a folder. Writes are not visible to other readers until ``commit``."""

    compression = COMPRESSION

    @property
    def rejects(self) -> DatedTable:
        """The quarantine table for rejected fact rows."""
        return DatedTable(self.spark, f"{self.folder}/quarantine/{FACT.name}")

    @property
    def check_log(self) -> DatedTable:
        """The results of the quality checks after each date's load."""
        return DatedTable(self.spark, f"{self.folder}/check_results")

    def create_tables(self) -> None:
        """Create any of the six tables that do not exist yet."""
        for table in TABLES.values():
            self.create(table.name, table.stored_schema, table.partitioned_by)

    def register_tables(self) -> None:
        """Register the current snapshot of each of the six tables as a temp view of the same name."""
        for name in TABLES:
            self[name].createOrReplaceTempView(name)

    def fact(self, *columns: str) -> DataFrame:
        return self[FACT.name].select(*columns)

    def row_count(self, table: Table) -> int:
        return self.notes.get(f"{table.name}.rows", 0)

    @property
    def newest_date(self) -> date:
        """The latest ingestion date of any loaded row."""
        return max(
            date.fromisoformat(self.notes.get(f"{name}.newest", str(date.min)))
            for name in TABLES
        )

    def upsert(
        self, table: Table, df: DataFrame, overwrite: Sequence[str] | None = None
    ) -> UpsertCounts:
        """Merge rows with unique natural keys into a table.

        ``df`` must contain the key, the attributes, ``first_loaded`` and ``last_loaded``. New rows
        get a surrogate key and ``created_at``. Matched rows update only the ``overwrite``
        columns, which default to the table's updatable columns.

        Existing rows are matched by key across all month partitions, using a scan with a broadcast filter
        on the batch's keys. Only partitions with changed rows are rewritten, and their other rows are
        copied without a shuffle.
        """
        if overwrite is None:
            overwrite = table.updatable or list(table.attributes)
        if unmatched := set(overwrite) - set(table.attributes):
            raise ValueError(
                f"{table.name} has no attributes {', '.join(sorted(unmatched))}"
            )
        self.create_tables()
        if not self.folders(table.name):
            return self.insert(table, df)
        source_df = _cast_to_table_schema(table, df)
        updates_df = compute_updates(self[table.name], source_df, table.key, overwrite)
        changed_partition = when(col("is_revised"), self.part(table.name)).alias("part")
        with temporary_scratch(self.spark):
            matched_df, metrics = materialize_measured(
                updates_df.select(
                    *table.key, "revised", "is_updated", changed_partition
                ),
                "known",
                rows=F.count("*"),
                updated=count_if("is_updated"),
                parts=collect_set("part"),
            )
            updated_df = apply_updates(
                self.read_parts(table.name, metrics["parts"]), matched_df, table.key
            )
            candidates_df, unmatched = split_by_keys(source_df, matched_df, table.key)
            # Unlike an anti-join, this selects the same columns as the join above, so Spark reuses its exchange.
            joined_df = candidates_df.join(
                matched_df.select(*table.key, "revised"), list(table.key), "left"
            )
            new_df = unmatched.unionByName(
                joined_df.filter("revised IS NULL").drop("revised")
            )
            inserted_count = self._write(table, new_df, updated_df, metrics["parts"])
        return UpsertCounts(
            inserted_count, metrics["updated"], metrics["rows"] - metrics["updated"]
        )

    def insert(self, table: Table, df: DataFrame) -> UpsertCounts:
        """Insert rows whose keys are known to be new, skipping the target table scan that ``upsert`` does."""
        self.create_tables()
        return UpsertCounts(
            self._write(
                table,
                _cast_to_table_schema(table, df),
                self.read_parts(table.name, ()),
                (),
            )
        )

    def remove(
        self, table: Table, df: DataFrame, partitions: Collection[int], count: int
    ) -> None:
        """Delete the ``count`` rows matching ``df`` from ``partitions``. Their surrogate keys are never reused."""
        candidates_df, unmatched_df = split_by_keys(
            self.read_parts(table.name, partitions), df, table.key
        )
        remaining_df = unmatched_df.unionByName(
            candidates_df.join(df, list(table.key), "anti")
        )
        self.append(
            table.name, remaining_df.select(*table.stored_columns), replacing=partitions
        )
        self.notes[f"{table.name}.rows"] = self.row_count(table) - count

    def resolve_keys(
        self, df: DataFrame, as_of: str = INGESTION_DATE, filtered: Collection[str] = ()
    ) -> DataFrame:
        """Add the surrogate key for each natural key (id or zip) present in the gold fact rows.

        A key is null if the dimension row had not been loaded by the date in the row's ``as_of`` column.
        For the ``filtered`` keys, ``df`` is read twice so that only the referenced dimension rows are shuffled.
        """
        for link in [
            link for link in FACT.resolved_links if link.gold_column in df.columns
        ]:
            dimension = TABLES[link.dimension]
            dim_keys_df = self[dimension.name].selectExpr(
                f"{dimension.key[0]} AS {link.gold_column}",
                f"{dimension.surrogate_key} AS _key",
                f"{FIRST_LOADED} AS _since",
            )
            if link.column in filtered:
                dim_keys_df, _ = split_by_keys(dim_keys_df, df, [link.gold_column])
            key_expr = f"IF(_since <= {as_of}, _key, NULL) AS {link.column}"
            df = lookup(df, dim_keys_df, link.gold_column).selectExpr(
                "* EXCEPT (_key, _since)", key_expr
            )
        return df

    def _write(
        self,
        table: Table,
        new_df: DataFrame,
        updated_df: DataFrame,
        partitions: Collection[int],
    ) -> int:
        """Insert ``new_df`` with surrogate keys and timestamps, and replace ``partitions`` with ``updated_df``.

        Returns the number of inserted rows, as observed during the write.
        """
        name = table.name
        max_key = self.notes.get(f"{table.name}.highest_key", 0)
        if table.surrogate_key:
            new_df = with_surrogate_keys(
                new_df, table.surrogate_key, table.key, above=max_key
            )
        new_df = new_df.selectExpr(
            "*", f"current_timestamp() AS {CREATED_AT}", "true AS is_new"
        )
        output_df, observation = observed(
            updated_df.unionByName(new_df, allowMissingColumns=True),
            inserted=F.count("is_new"),
            key=F.max(table.primary_key),
            newest=F.max(LAST_LOADED).cast("string"),
        )
        self.append(name, output_df.drop("is_new"), replacing=partitions)
        metrics = observation.get
        self.notes[f"{name}.highest_key"] = max(max_key, metrics["key"] or 0)
        self.notes[f"{name}.newest"] = max(
            self.notes.get(f"{name}.newest", str(date.min)), metrics["newest"] or ""
        )
        self.notes[f"{name}.rows"] = self.row_count(table) + metrics["inserted"]
        return metrics["inserted"]


def _cast_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the non-generated columns, cast them to the table's types and replace NaN with null."""
    return df.selectExpr(
        *(
            f"CAST({f'nanvl({name}, NULL)' if sql_type == 'double' else name} AS {sql_type}) AS {name}"
            for name, sql_type in table.stored_columns.items()
            if name not in (table.surrogate_key, CREATED_AT)
        )
    )
