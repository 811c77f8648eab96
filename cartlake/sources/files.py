"""Helpers for directory listings and small text files on any Hadoop-compatible file system.

PySpark has no API for these, so this module alone calls the Hadoop FileSystem API through the session's
JVM. Path resolution and credentials therefore match those of Spark's own readers and writers.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = str.maketrans(
    {character: "\\" + character for character in "\\{}[]*?"}
)


class FileEntry(NamedTuple):
    """A file's name and size in bytes."""

    name: str
    size: int


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _children(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = _resolve(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return path.translate(_GLOB_CHARACTERS)


def unique_name(prefix: str) -> str:
    """Generate a unique file or directory name with the given prefix."""
    return f"{prefix}-{uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List files sorted by name, skipping those Spark treats as hidden. Empty if the directory is missing."""
    statuses = (status for status in _children(spark, folder) if status.isFile())
    entries = (
        FileEntry(status.getPath().getName(), status.getLen()) for status in statuses
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """List subdirectory names in sorted order. Empty if the directory is missing."""
    return sorted(
        status.getPath().getName()
        for status in _children(spark, folder)
        if status.isDirectory()
    )


def parquet_columns(spark: SparkSession, folder: str) -> list[str] | None:
    """Read column names from one Parquet footer to avoid a Spark job. Return None if there are no files."""
    fs, pattern = _resolve(spark, f"{literal(folder)}/[!_.]*")
    if not (statuses := fs.globStatus(pattern)):
        return None
    reader = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(fs.getConf(), statuses[0]).getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Read a UTF-8 file lazily, line by line, inferring any compression codec from its extension."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        if not path.endswith((".csv", ".json")):
            codec_factory = _java_class(
                spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )
            codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
            stream = codec.createInputStream(stream) if codec else stream
        reader = _java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        yield iter(_java_class(spark, "java.io.BufferedReader")(reader).readLine, None)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists.

    Only HDFS guarantees that one of two concurrent writers fails; a local or object store may accept both.
    """
    folder, _ = path.rsplit("/", 1)
    fs, staging_path = _resolve(spark, f"{folder}/{unique_name('_draft')}")
    _, target_path = _resolve(spark, path)
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory to ``new_path``, which must not already exist."""
    fs, source_path = _resolve(spark, path)
    _, target_path = _resolve(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    folder = f"{parent}/{unique_name(prefix)}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
