"""Small-file I/O and directory listings on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    concat,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    xxhash64,
)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names in a folder in descending order. Yields nothing if the folder doesn't exist."""
    file_system, pattern = resolve_path(spark, f"{folder}/*")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(pattern))
    )


def get_content_summary(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return the file count and total bytes under `path` using only metadata, or None if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def fingerprint(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return the content summary plus a hash of every file's name, size and modification time. No file is opened."""
    if (summary := get_content_summary(spark, path)) is None:
        return None
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_hash = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    return summary | {"hash": listing.agg(bit_xor(file_hash)).first()[0]}


def input_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path in a scan of `folder`, prefixed with `folder` as given, not fully qualified."""
    file_system, hadoop_path = resolve_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toString()
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return concat(lit(folder.rstrip("/")), substr(path, lit(len(root) + 1)))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file. Fails if the file already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_path(spark, path)
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        raise OSError(
            f"cannot read {path}: {error.java_exception.getMessage()}"
        ) from error


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()
