"""Write web pages to sharded WARC archives and read them back.

Output is deterministic: the same pages and settings produce byte-identical files on any cluster.
Pages are range-partitioned and sorted by ``page_id``, each record is a separate gzip member, and
headers and digests are derived from the page alone.
"""

import gzip
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    from_json,
    length,
    lit,
    pmod,
    sha1,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cutline.llm.arrays import split_batches
from cutline.llm.joins import with_join_hint
from cutline.llm.shared_files import PendingFile, SharedFolder
from cutline.llm.warc_records import format_record, parse_records
from cutline.session import ship_library, staged

SAMPLES_PER_SHARD = 64
HEADER_BYTES = 500
RECORDS_PER_BATCH = 256

FILES_SCHEMA = pa.schema(
    {"name": pa.string(), "bytes": pa.int64(), "records": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcWriter:
    """Writes one WARC record per (``page_id``, ``url``, ``html``) row.

    Payloads are deduplicated: the page with the largest id is stored as a response, and its
    duplicates as revisit records. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and null ids sort first. Rows with a duplicate id each get a record, all of the
    same type if their payloads match. Records are never split, so one that exceeds the file size
    limit gets its own file. Empty input produces a manifest with no files.

    Attributes:
        n_shards: the number of id ranges, each written by one task.
        max_file_bytes: the compressed size at which a shard rolls over to a new file.
        min_revisit_bytes: smaller payloads are always stored, as a revisit would save little.
        date: the capture time to record. It is a setting so that reruns are byte-identical.
    """

    n_shards: int
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6

    def write(self, pages: DataFrame, path: str) -> None:
        """Write the archives to the folder ``path``, then publish their manifest."""
        spark = pages.sparkSession
        ship_library(spark)
        folder = SharedFolder.at(spark, path)
        payload = coalesce("html", lit("")).cast("binary")
        pages = pages.select(
            col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            sha1(payload).alias("digest"),
        )
        page_sizes = pages.select("page_id", "digest", length("payload").alias("size"))
        page_sizes = staged(page_sizes, "page-digests")
        is_revisit = ~col("page_id").eqNullSafe(col("original"))
        files = (
            pages.join(with_join_hint(self._originals(page_sizes)), "digest", "left")
            .withColumn("refers_to", when(is_revisit, col("original")))
            .withColumn("shard", self._shard(page_sizes))
            .repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("page_id", "digest", "url")
            .mapInArrow(
                partial(self._write_shards, folder), from_arrow_schema(FILES_SCHEMA)
            )
            .collect()
        )
        folder.publish(spark, {"files": [file.asDict() for file in sorted(files)]})

    def _originals(self, page_sizes: DataFrame) -> DataFrame:
        """Return the page id of the response record for each deduplicated payload."""
        digest_groups = (
            page_sizes.where(col("size") >= self.min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        )
        return staged(
            digest_groups.where("n_pages > 1").drop("n_pages"), "warc-originals"
        )

    def _shard(self, page_sizes: DataFrame) -> Column:
        """Return each page's shard id, using range boundaries that balance shards by byte size.

        Spark's range partitioner samples nondeterministically. This samples by id hash instead,
        selecting about ``SAMPLES_PER_SHARD`` ids per shard regardless of the number of pages.
        """
        weight = col("size") + HEADER_BYTES
        total_bytes = page_sizes.agg(F.sum(weight)).first()[0] or 0
        sample_interval = 1 + total_bytes // (self.n_shards * SAMPLES_PER_SHARD)
        sampled_pages = page_sizes.where(
            pmod(xxhash64("page_id"), lit(sample_interval)) < weight
        )
        sampled_ids = sorted(
            row[0]
            for row in sampled_pages.select("page_id").dropna().distinct().collect()
        )
        boundary_indices = {
            len(sampled_ids) * shard // self.n_shards
            for shard in range(1, self.n_shards)
        }
        boundaries = [
            sampled_ids[index] for index in sorted(boundary_indices) if sampled_ids
        ]
        boundaries_col = from_json(lit(str(boundaries)), "array<long>")

        def binary_search_step(index: Column, stride: Column) -> Column:
            should_advance = try_element_at(boundaries_col, index + stride) <= col(
                "page_id"
            )
            return when(should_advance, index + stride).otherwise(index)

        strides = [1 << bit for bit in reversed(range(self.n_shards.bit_length()))]
        return aggregate(lit(strides), lit(0), binary_search_step)

    def _members(self, pages: Iterable[dict[str, Any]]) -> Iterator[bytes]:
        for _, duplicates in groupby(pages, itemgetter("page_id", "digest")):
            for duplicate_index, page in enumerate(duplicates):
                record = format_record(page, self.date, duplicate_index)
                yield gzip.compress(record, self.compression_level, mtime=0)

    def _write_shards(
        self, folder: SharedFolder, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for chunk in split_batches(batches, "payload")
            for page in chunk.to_pylist()
        )
        for shard, shard_pages in groupby(pages, itemgetter("shard")):
            members = self._members(shard_pages)
            member, files = next(members), []
            while member:
                pending_file, n_records = PendingFile(folder), 0
                while member and (
                    not n_records
                    or pending_file.size + len(member) <= self.max_file_bytes
                ):
                    pending_file.write(member)
                    member = next(members, None)
                    n_records = n_records + 1
                name = pending_file.finish(
                    f"pages-{shard:06d}-{len(files):05d}", "warc.gz"
                )
                files.append(
                    {"name": name, "bytes": pending_file.size, "records": n_records}
                )
            yield pa.RecordBatch.from_pylist(files, FILES_SCHEMA)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the manifest's files into one ``RECORDS_SCHEMA`` row per record, one task per file.

    Revisit records have the size and digest of the full payload, but a null ``payload``. A corrupt
    or truncated file fails the job.
    """
    ship_library(spark)
    folder = SharedFolder.at(spark, path)
    files = folder.manifest(spark)["files"]
    schema = (
        RECORDS_SCHEMA
        if payloads
        else RECORDS_SCHEMA.remove(RECORDS_SCHEMA.get_field_index("payload"))
    )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            files[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            with folder.open(file["name"]) as compressed, gzip.open(
                compressed
            ) as stream:
                if compressed.size() != file["bytes"]:
                    raise ValueError(
                        f"{file['name']} does not have the size in the manifest"
                    )
                for records in batched(parse_records(stream), RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(records, schema)

    file_indices = spark.range(len(files), numPartitions=max(1, len(files)))
    return file_indices.mapInArrow(read_files, from_arrow_schema(schema))
