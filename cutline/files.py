"""File listing and metadata utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from functools import partial
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve ``path`` to."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def walk_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield full file paths under ``path`` in sorted order, including hidden files."""
    file_system, hadoop_path = _locate(spark, path)

    def walk(directory: JavaObject) -> Iterator[str]:
        entries = {
            entry.getPath().toString(): entry
            for entry in file_system.listStatus(directory)
        }
        for entry_path, entry in sorted(entries.items()):
            yield from walk(entry.getPath()) if entry.isDirectory() else [entry_path]

    return walk(hadoop_path)


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_parquet_schema(
    spark: SparkSession, uri: str
) -> tuple[tuple[str, DataType, bool], ...]:
    """Return ``(name, type, is_nanosecond_timestamp)`` for each column of a Parquet file.

    Spark has no nanosecond timestamp type, but can read such columns as longs.
    """
    jvm_class = partial(getattr, spark._jvm)
    file_system, hadoop_path = _locate(spark, unquote(uri))
    reader = jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    parquet_schema = (
        reader.readFooter(file_system.getConf(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    sql_conf = jvm_class("org.apache.spark.sql.internal.SQLConf")()
    sql_conf.setConfString("spark.sql.legacy.parquet.nanosAsLong", "true")
    package = "org.apache.spark.sql.execution.datasources.parquet"
    spark_schema = jvm_class(f"{package}.ParquetToSparkSchemaConverter")(
        sql_conf
    ).convert(parquet_schema)
    return tuple(
        (
            field.name,
            field.dataType,
            "TIMESTAMP(NANOS" in str(parquet_field.getLogicalTypeAnnotation()),
        )
        for field, parquet_field in zip(
            StructType.fromJson(json.loads(spark_schema.json())),
            parquet_schema.getFields(),
        )
    )


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return a table's file count, size and modification time, to detect appends and overwrites."""
    file_system, hadoop_path = _locate(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    # Object stores report the current time for directories, so use a file's modification time.
    files = file_system.listFiles(hadoop_path, True)
    modified_at = files.next().getModificationTime() if files.hasNext() else 0
    return [summary.getFileCount(), summary.getLength(), modified_at]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class CommitLog:
    """A directory of versioned JSON commit records, where the latest holds the current state.

    A job appends a record once its data is fully written. Records are committed by rename, so an
    interrupted job leaves either the old state or the new one. Concurrent writers are unsupported.
    """

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the log is empty."""
        count = len(self)
        return self.record(count) if count else None

    def record(self, version: int) -> dict[str, Any]:
        """Read the record for ``version``, which ranges from 1 to the length of the log."""
        file_system, hadoop_path = _locate(self._spark, self._path(version))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version."""
        _, target_hadoop_path = _locate(self._spark, self._path(len(self) + 1))
        temp_path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        write_bytes(self._spark, temp_path, json.dumps(record, indent=2).encode())
        file_system, temp_hadoop_path = _locate(self._spark, temp_path)
        if file_system.exists(target_hadoop_path) or not file_system.rename(
            temp_hadoop_path, target_hadoop_path
        ):
            raise RuntimeError(f"another job is writing to {self._folder}")

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def __len__(self) -> int:
        """Count records by exponential search to avoid a full listing. Versions have no gaps."""
        count, stride = 0, 1
        while exists(self._spark, self._path(count + stride)):
            count, stride = count + stride, stride * 2
        while stride := stride // 2:
            if exists(self._spark, self._path(count + stride)):
                count += stride
        return count
