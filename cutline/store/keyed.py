"""Upserts into a Parquet table with one row per key."""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cutline.files import CommitLog, list_names, total_size_bytes
from cutline.operators.asof import get_latest_rows
from cutline.operators.reshape import union_by_name
from cutline.session import broadcast_if_small
from cutline.sources.parquet import empty_table
from cutline.sources.schemas import LONG, conform
from cutline.store.tables import (
    SNAPSHOT_DATE,
    rebalance_by_snapshot_date,
    collect_distinct_dates,
    list_partition_dates,
)

_UPSERT_NO = "_upsert_no"
_UNDATED_PARTITION = ""
_MIN_COMPACTION_SKIP_BYTES = 1 << 20


class KeyedTable:
    """A merge-on-read table with atomic upserts.

    Each upsert writes a new Parquet directory (a part) and then records it in a commit log, so
    write cost scales with the incoming rows and files in use by readers are never modified. Reads
    merge the parts by key. Once there are ``max_parts`` parts, the next upsert compacts them.

    Args:
        combine: Merges rows with the same key into one. Defaults to last-write-wins.
        dated_by: Timestamp column to partition by date; must be constant for each key. Each date
            has its own parts, so reads and compactions touch only the relevant partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 8,
        dated_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine or (
            lambda rows: get_latest_rows(rows, keys, [_UPSERT_NO])
        )
        self._max_parts = max_parts
        self._dated_by = dated_by
        self._journal = CommitLog(spark, f"{path}/_journal")

    def read(
        self, dates: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the last committed upsert.

        ``dates`` selects date partitions, and ``among`` is a DataFrame of key values to filter by.
        """
        parts_by_date = self._state()["parts"]
        partitions = [
            parts
            for date, parts in parts_by_date.items()
            if dates is None or date in dates
        ]
        keys_df = (
            broadcast_if_small(among.distinct())
            if partitions and among is not None
            else None
        )

        def scan_parts(parts: Sequence[str]) -> DataFrame:
            df = self._scan(parts)
            return df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")

        dfs = []
        if single_parts := [parts[0] for parts in partitions if len(parts) == 1]:
            dfs.append(scan_parts(single_parts))
        if parts_to_merge := [
            part for parts in partitions if len(parts) > 1 for part in parts
        ]:
            dfs.append(self._combine(scan_parts(parts_to_merge)))
        return union_by_name(dfs or [empty_table(self._spark, self._schema)]).select(
            *self._schema.names
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``rows``."""
        dates = (
            collect_distinct_dates(rows, self._dated_by)
            if self._dated_by and self.dates()
            else None
        )
        return self.read(dates, among=rows.select(*self._keys))

    def dates(self) -> list[str]:
        """Return the partition dates of a table configured with ``dated_by``."""
        return sorted(self._state()["parts"])

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._state()["upserts"] > 0

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self._state()["batch_id"]

    def progress(self) -> dict[str, Any]:
        """Return the source read progress recorded by the last committed upsert."""
        return self._state()["progress"]

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, **progress: Any
    ) -> None:
        """Upsert ``rows``, which must have unique keys, and record ``progress`` in the same commit.

        An already applied ``batch_id`` is skipped, making replays idempotent.
        """
        state = self._state()
        if batch_id is not None and batch_id <= state["batch_id"]:
            return
        upsert_no = state["upserts"] + 1
        parts_by_date = state["parts"]
        parts_to_compact = []
        for date, parts in parts_by_date.items():
            n_retained = (
                len(parts) if len(parts) < self._max_parts else self._n_spared(parts)
            )
            parts_by_date[date], parts_to_compact = (
                parts[:n_retained],
                parts_to_compact + parts[n_retained:],
            )

        def add_upsert_no(df: DataFrame) -> DataFrame:
            return df.select(
                *self._schema.names, lit(upsert_no).cast(LONG).alias(_UPSERT_NO)
            )

        rows = add_upsert_no(conform(rows, self._schema, self._path))
        if parts_to_compact:
            rows = add_upsert_no(
                self._combine(union_by_name([self._scan(parts_to_compact), rows]))
            )
        for date, part in self._write(rows).items():
            parts_by_date[date] = [*parts_by_date.get(date, []), part]
        last_batch_id = state["batch_id"] if batch_id is None else batch_id
        self._journal.append(
            {
                "upserts": upsert_no,
                "parts": parts_by_date,
                "batch_id": last_batch_id,
                "progress": progress,
            }
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories for cleanup by a retention policy."""
        partitions = self._state()["parts"].values()
        referenced = {
            "_journal",
            *(part.partition("/")[0] for parts in partitions for part in parts),
        }
        names = list_names(self._spark, self._path)
        return [f"{self._path}/{name}" for name in names if name not in referenced]

    def _state(self) -> dict[str, Any]:
        return self._journal.latest() or {
            "upserts": 0,
            "parts": {},
            "batch_id": -1,
            "progress": {},
        }

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(_UPSERT_NO, LONG)
        )
        return reader.parquet(*[f"{self._path}/{part}" for part in parts])

    def _n_spared(self, parts: Sequence[str]) -> int:
        """Return the number of leading parts to exclude from compaction (0 or 1).

        A large oldest part is skipped until the others total at least half its size.
        """
        oldest_size, *other_sizes = (
            total_size_bytes(self._spark, f"{self._path}/{part}") for part in parts
        )
        return int(
            bool(other_sizes)
            and oldest_size > max(2 * sum(other_sizes), _MIN_COMPACTION_SKIP_BYTES)
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to a new directory and return the relative part path for each date."""
        name = f"part-{uuid.uuid4().hex}"
        path = f"{self._path}/{name}"
        if not self._dated_by:
            rows.write.parquet(path)
            return {_UNDATED_PARTITION: name}
        rebalance_by_snapshot_date(rows, self._dated_by).write.partitionBy(
            SNAPSHOT_DATE
        ).parquet(path)
        dates = list_partition_dates(self._spark, path)
        return {date: f"{name}/{SNAPSHOT_DATE}={date}" for date in dates}
