"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new, immutable version directory. A small numbered manifest file lists
the directories that make up each partition of each table, and a change becomes visible when the next
manifest is created. An interrupted job therefore leaves only unreferenced directories, and a reader
keeps a consistent snapshot for as long as it needs.

The scheduler must ensure a single writer per table set. A second writer fails if its version number
already exists, but for simultaneous commits this is only guaranteed on HDFS.
"""

import json
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cartlake.frames import Schema, as_struct, create_empty_df
from cartlake.sources import files

# Shard manifests into directories of this size to keep listings small for long-running streams.
VERSIONS_PER_FOLDER = 500


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the table set."""


class _Table(NamedTuple):
    """A table's manifest entry. Its folders are ``<version>``, or ``<version>/part=<number>`` if partitioned."""

    schema: dict
    partitioned_by: str | None
    folders: list[str]


def _filter_partition_folders(
    folders: Iterable[str], parts: Collection[int]
) -> list[str]:
    partition_names = {f"part={partition_id}" for partition_id in parts}
    return [
        folder for folder in folders if folder.rpartition("/")[2] in partition_names
    ]


class TableSet:
    """The latest committed snapshot of a directory of tables, plus the changes staged on this instance.

    Reads on this instance see staged changes; other readers see them after ``commit``. Different tables
    may be written from different threads. ``notes`` holds small JSON metadata committed with the data.
    """

    # Parquet compression codec. None uses the session default.
    compression: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.version = self._latest_version()
        self._tables, self.notes = self._read_pointer(self.version)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, relative to the table root."""
        if name not in self:
            raise MissingTableError(f"{self.folder} has no table {name}")
        return self._tables[name].folders

    def create(
        self, name: str, schema: Schema, partitioned_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist. ``partitioned_by`` is a SQL expression for the partition ID."""
        self._tables.setdefault(
            name, _Table(as_struct(schema).jsonValue(), partitioned_by, [])
        )

    def part(self, name: str) -> Column:
        """Return the expression that computes a row's partition ID in a partitioned table."""
        return expr(f"coalesce({self._tables[name].partitioned_by}, 0)")

    def read_parts(self, name: str, parts: Collection[int]) -> DataFrame:
        """Read the given partitions without listing any others."""
        return self._read(name, _filter_partition_folders(self.folders(name), parts))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.create(name, rows.schema)
        new_folders = self.write_version(name, rows)
        self._tables[name] = self._tables[name]._replace(
            schema=rows.schema.jsonValue(), folders=new_folders
        )

    def append(
        self, name: str, rows: DataFrame, replacing: Collection[int] = ()
    ) -> None:
        """Append rows, overwriting the partitions in ``replacing``. All other partitions keep their files."""
        replaced_folders = set(_filter_partition_folders(self.folders(name), replacing))
        retained_folders = [
            folder for folder in self.folders(name) if folder not in replaced_folders
        ]
        self._tables[name] = self._tables[name]._replace(
            folders=retained_folders + self.write_version(name, rows)
        )

    def gathered(self, name: str, rows: DataFrame) -> DataFrame:
        """Rebalance rows by table partition to avoid small files. Spark splits oversized partitions."""
        return (
            rows.withColumn("part", self.part(name))
            .hint("rebalance", "part")
            .drop("part")
        )

    def commit(self) -> None:
        """Atomically publish all staged changes to readers."""
        tables = {name: table._asdict() for name, table in self._tables.items()}
        manifest = json.dumps({"tables": tables, "notes": self.notes})
        files.create_text(self.spark, self._pointer_path(self.version + 1), manifest)
        self.version += 1

    def write_version(self, name: str, rows: DataFrame) -> list[str]:
        """Write rows to a new version directory of a table and return the data directories written."""
        version = files.unique_name(f"v{self.version + 1}")
        if self._tables[name].partitioned_by:
            writer = rows.withColumn("part", self.part(name)).write.partitionBy("part")
        else:
            writer = rows.write
        writer.parquet(f"{self.folder}/{name}/{version}", compression=self.compression)
        return self._folders_of(name, version)

    def expired_folders(self, versions_kept: int = 2) -> list[str]:
        """List the directories not used by the latest ``versions_kept`` versions or by an active writer.

        Nothing is deleted. The owner must decide whether readers of older snapshots still need them.
        """
        if versions_kept < 1:
            raise ValueError("the newest version must be kept")
        retained_versions = range(
            self.version, max(self.version - versions_kept, 0), -1
        )
        snapshots = [self._read_pointer(version)[0] for version in retained_versions]
        committed_prefixes = {f"v{version}" for version in range(1, self.version + 1)}
        expired = []
        for name in self._tables:
            referenced = {
                folder
                for tables in snapshots
                if name in tables
                for folder in tables[name].folders
            }
            for version in files.list_folders(self.spark, f"{self.folder}/{name}"):
                if version.partition("-")[0] in committed_prefixes:
                    unreferenced = (
                        folder
                        for folder in self._folders_of(name, version)
                        if folder not in referenced
                    )
                    expired += [
                        f"{self.folder}/{name}/{folder}" for folder in unreferenced
                    ]
        return expired

    def _folders_of(self, name: str, version: str) -> list[str]:
        if not self._tables[name].partitioned_by:
            return [version]
        return [
            f"{version}/{partition}"
            for partition in files.list_folders(
                self.spark, f"{self.folder}/{name}/{version}"
            )
        ]

    def _read(self, name: str, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        root = files.literal(f"{self.folder}/{name}")
        return self.spark.read.schema(schema).parquet(
            *(f"{root}/{folder}" for folder in folders)
        )

    def _latest_version(self) -> int:
        root = f"{self.folder}/_versions"
        for shard in reversed(files.list_folders(self.spark, root)):
            if manifests := files.list_files(self.spark, f"{root}/{shard}"):
                return int(manifests[-1].name.removesuffix(".json"))
        return 0

    def _read_pointer(self, version: int) -> tuple[dict[str, _Table], dict]:
        if not version:
            return {}, {}
        with files.open_lines(self.spark, self._pointer_path(version)) as lines:
            manifest = json.loads(next(lines))
        return {
            name: _Table(**entry) for name, entry in manifest["tables"].items()
        }, manifest["notes"]

    def _pointer_path(self, version: int) -> str:
        return f"{self.folder}/_versions/{version // VERSIONS_PER_FOLDER:08d}/{version:010d}.json"
