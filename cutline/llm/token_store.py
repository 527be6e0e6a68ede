"""Store token ids in raw binary shards, with key lookups through a minimal perfect hash index.

In manifest order, the shards contain only the token ids of all documents, sorted by ``doc_id``,
so a trainer can memory-map them directly.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    max_by,
    min_by,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cutline.llm.arrays import lengths_to_offsets, run_slices
from cutline.llm.columns import text_or_empty
from cutline.llm.shared_files import PendingFile, SharedFolder
from cutline.llm.token_index import (
    IndexPartition,
    partition_column,
    partition_for_key,
    write_index_partition,
)
from cutline.llm.tokenization import Encoding, encoder
from cutline.session import SHUFFLE_PARTITIONS, ship_library, stage_in_small_batches

MAX_SHARD_BYTES = 1 << 30
MAX_SHARD_DOCUMENTS = 250_000
MAX_KEYS_PER_PARTITION = 1_000_000
TOKENS_PER_READ = 1 << 20

_KEY_FIELDS = {"doc_id": pa.int64(), "copy": pa.int64()}
_EXTENT_FIELDS = {"offset": pa.int64(), "n_tokens": pa.int64()}
_SHARD_STARTS_SCHEMA = pa.schema(
    {"file": "string", "shard": "int32", "id": "int64", "carry": "int64"}
)
WRITE_RESULT_SCHEMA = pa.schema(_KEY_FIELDS | _EXTENT_FIELDS | {"file": pa.string()})
LOCATIONS_SCHEMA = pa.schema(_KEY_FIELDS | {"shard": pa.int32()} | _EXTENT_FIELDS)
DOCUMENTS_SCHEMA = pa.schema(
    _KEY_FIELDS | {"start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
)


class TokenLookup(Protocol):
    """A callable that returns a document's token ids, or None if it is not in the store."""

    def __call__(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None: ...


@dataclass(frozen=True)
class TokenStore:
    """A published store of tokenized documents.

    Each input row is one document. Null or empty text encodes to just the end-of-document token;
    long text is never truncated or split across shards. Rows with a duplicate ``doc_id``, such as
    upsampled rows in a data mix, are ordered by text hash and numbered by ``copy``, starting at 0.
    Null ids sort first. Empty input produces a store with no shards.

    Attributes:
        catalog: the Parquet table of all keys, needed because the index cannot enumerate them.
        shards: the token file names. ``starts`` holds each shard's global token offset.
        parts: the index partition file names; None for an empty partition.
    """

    folder: SharedFolder
    dtype: str
    catalog: str
    shards: list[str]
    starts: list[int]
    parts: list[str | None]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoding: Encoding,
        max_shard_bytes: int = MAX_SHARD_BYTES,
    ) -> Self:
        """Tokenize ``docs`` into a store at ``path``. Shuffles the text once, never the tokens."""
        spark = docs.sparkSession
        ship_library(spark)
        folder = SharedFolder.at(spark, path)
        text = text_or_empty().cast("binary")
        write_shards = partial(_write_shards, folder, encoding, max_shard_bytes)
        write_results = (
            docs.select(col("doc_id").cast("long"), text.alias("text"))
            .withColumns({"content": xxhash64("text"), "origin": spark_partition_id()})
            # The last two columns spread a skewed doc_id across multiple tasks.
            .repartitionByRange("doc_id", "content", "origin")
            .sortWithinPartitions("doc_id", "content")
            .mapInArrow(write_shards, from_arrow_schema(WRITE_RESULT_SCHEMA))
        )
        shards, locations = _build_shard_catalog(
            stage_in_small_batches(write_results, "token-places")
        )
        catalog_name = f"catalog-{uuid.uuid4().hex}"
        locations.write.parquet(f"{folder.uri}/{catalog_name}")
        manifest = {
            "dtype": encoding.dtype,
            "catalog": catalog_name,
            "shards": [shard["file"] for shard in shards],
            "starts": lengths_to_offsets(
                np.array([shard["n_tokens"] for shard in shards])
            )[:-1].tolist(),
            "parts": _write_index(
                folder, spark.read.parquet(f"{folder.uri}/{catalog_name}")
            ),
        }
        folder.publish(spark, manifest)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the latest store published at ``path``."""
        folder = SharedFolder.at(spark, path)
        return cls(folder, **folder.manifest(spark))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        return spark.read.parquet(f"{self.folder.uri}/{self.catalog}").select(
            *_KEY_FIELDS
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return a ``DOCUMENTS_SCHEMA`` row for each (``doc_id``, ``copy``) row found in the store.

        ``start`` is the document's global token offset, and ``ids`` holds its token ids as
        little-endian unsigned 32-bit integers.
        """
        ship_library(keys.sparkSession)
        return (
            keys.select(*[col(name).cast("long") for name in _KEY_FIELDS])
            .where(isnotnull("copy"))
            .withColumn("part", partition_column(len(self.parts)))
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, from_arrow_schema(LOCATIONS_SCHEMA))
            .withColumn("stretch", floor(col("offset") / TOKENS_PER_READ))
            .hint("rebalance", "shard", "stretch")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(self._read, from_arrow_schema(DOCUMENTS_SCHEMA))
        )

    @contextmanager
    def lookup(self) -> Iterator[TokenLookup]:
        """Yield a point lookup that needs no Spark job: one slot read and one token read per key."""
        with ExitStack() as stack:
            open_file = cache(lambda name: stack.enter_context(self.folder.open(name)))
            open_index = cache(lambda name: IndexPartition(open_file(name)))

            def get_token_ids(doc_id: int | None, copy: int = 0) -> np.ndarray | None:
                index_name = self.parts[
                    partition_for_key(doc_id, copy, len(self.parts))
                ]
                key = pa.record_batch([[doc_id], [copy]], pa.schema(_KEY_FIELDS))
                for location in (
                    open_index(index_name).locate(key).to_pylist() if index_name else []
                ):
                    shard = open_file(self.shards[location["shard"]])
                    return self._ids(shard, location["offset"], location["n_tokens"])
                return None

            yield get_token_ids

    def _ids(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        return np.frombuffer(
            shard.read_at(n_tokens * itemsize, offset * itemsize), self.dtype, n_tokens
        )

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for run in run_slices(partition_ids):
                if name := self.parts[partition_ids[run.start]]:
                    with IndexPartition(self.folder.open(name)) as partition:
                        yield partition.locate(batch[run].drop_columns("part"))

    def _read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read token ids, coalescing reads for documents that start in the same block of a shard."""
        for batch in batches:
            shard_ids, offsets = batch["shard"].to_numpy(), batch["offset"].to_numpy()
            ends = offsets + batch["n_tokens"].to_numpy()
            global_offsets = np.asarray(self.starts)[shard_ids] + offsets
            for run in run_slices(global_offsets - offsets % TOKENS_PER_READ):
                span_start = offsets[run.start]
                with self.folder.open(self.shards[shard_ids[run.start]]) as shard:
                    span = self._ids(
                        shard, span_start, ends[run].max() - span_start
                    ).astype("<u4")
                ids = [
                    span[a:b].tobytes()
                    for a, b in zip(offsets[run] - span_start, ends[run] - span_start)
                ]
                rows = batch[run]
                columns = [
                    rows["doc_id"],
                    rows["copy"],
                    global_offsets[run],
                    rows["n_tokens"],
                    ids,
                ]
                yield pa.record_batch(columns, DOCUMENTS_SCHEMA)


def _write_shards(
    folder: SharedFolder,
    encoding: Encoding,
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition and yield document locations. ``copy`` restarts in each shard."""
    encode = encoder(encoding)
    itemsize = np.dtype(encoding.dtype).itemsize
    stem = f"tokens-{TaskContext.get().partitionId():07d}"
    pending_file, entries, n_shards = None, [], 0

    def finish_shard() -> pa.RecordBatch:
        name = pending_file.finish(f"{stem}-{n_shards:06d}", "ids")
        return pa.record_batch(
            [*map(list, zip(*entries)), [name] * len(entries)], WRITE_RESULT_SCHEMA
        )

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            packed_ids = encode(text.as_py())
            is_full = entries and pending_file.size + len(packed_ids) > max_bytes
            if is_full or len(entries) == MAX_SHARD_DOCUMENTS:
                yield finish_shard()
                entries, n_shards = [], n_shards + 1
            if not entries:
                pending_file = PendingFile(folder)
            copy = entries[-1][1] + 1 if entries and entries[-1][0] == doc_id else 0
            entries.append(
                (
                    doc_id,
                    copy,
                    pending_file.size // itemsize,
                    len(packed_ids) // itemsize,
                )
            )
            pending_file.write(packed_ids)
    if entries:
        yield finish_shard()


def _build_shard_catalog(write_results: DataFrame) -> tuple[list[Row], DataFrame]:
    """Return the ordered shards and ``LOCATIONS_SCHEMA`` rows, with ``copy`` numbered globally."""
    summaries = write_results.groupBy("file").agg(
        F.sum("n_tokens").alias("n_tokens"),
        min_by("doc_id", "offset").alias("first_id"),
        max_by("doc_id", "offset").alias("last_id"),
        max_by("copy", "offset").alias("last_copy"),
    )
    shards = sorted(summaries.collect())
    shard_starts = []
    prev_doc_id = None
    next_copy = 0
    for shard_id, shard in enumerate(shards):
        carry = next_copy if shard.first_id == prev_doc_id else 0
        shard_starts.append(
            {
                "file": shard.file,
                "shard": shard_id,
                "id": shard.first_id,
                "carry": carry,
            }
        )
        next_copy = (
            shard.last_copy + 1 + (carry if shard.last_id == shard.first_id else 0)
        )
        prev_doc_id = shard.last_id

    starts_df = write_results.sparkSession.createDataFrame(
        pa.Table.from_pylist(shard_starts, _SHARD_STARTS_SCHEMA)
    )
    copy_offset = when(col("doc_id").eqNullSafe(col("id")), col("carry")).otherwise(0)
    locations = write_results.join(starts_df, "file").withColumn(
        "copy", col("copy") + copy_offset
    )
    return shards, locations.select(*LOCATIONS_SCHEMA.names)


def _write_index(folder: SharedFolder, catalog: DataFrame) -> list[str | None]:
    n_tasks = int(catalog.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_partitions = max(n_tasks, math.ceil(catalog.count() / MAX_KEYS_PER_PARTITION))

    def write_partition(rows: pa.Table) -> pa.Table:
        partition_id = rows["part"][0].as_py()
        return pa.table(
            {
                "number": [partition_id],
                "name": [write_index_partition(folder, partition_id, rows)],
            }
        )

    partitions = catalog.withColumn("part", partition_column(n_partitions)).groupBy(
        "part"
    )
    file_names = dict(
        partitions.applyInArrow(write_partition, "number long, name string").collect()
    )
    return [file_names.get(partition_id) for partition_id in range(n_partitions)]
