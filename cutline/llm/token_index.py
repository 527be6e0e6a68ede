"""Token store index: constant-time lookup from a document key to its location in a shard.

A key is a (``doc_id``, ``copy``) pair. Keys are hash-partitioned, with one file per partition: the
byte length of a minimal perfect hash function, the function itself, and one fixed-size slot per key.
"""

import zlib
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, crc32

from cutline.llm.arrays import combine_hashes, mix64
from cutline.llm.perfect_hash import PerfectHash
from cutline.llm.shared_files import PendingFile, SharedFolder

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i8"), ("shard", "<i4")]
)
LOCATION_COLUMNS = ("shard", "offset", "n_tokens")

# Read up to this many slots individually; beyond that, one read of all slots is cheaper.
_MAX_SINGLE_READS = 64


def partition_column(n_partitions: int) -> Column:
    """Return an expression for the index partition of each row's key."""
    return (crc32(concat_ws(":", "doc_id", "copy")) % n_partitions).cast("int")


def partition_for_key(doc_id: int | None, copy: int, n_partitions: int) -> int:
    """Return the index partition of a single key, matching ``partition_column``."""
    return (
        zlib.crc32((f"{copy}" if doc_id is None else f"{doc_id}:{copy}").encode())
        % n_partitions
    )


def _keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each key as two uint64s. The second's lowest bit distinguishes a null id from 0."""
    doc_ids = rows["doc_id"]
    copy_and_null_flag = 2 * np.asarray(rows["copy"]) + np.asarray(doc_ids.is_null())
    return np.column_stack(
        [np.asarray(doc_ids.fill_null(0)), copy_and_null_flag]
    ).astype(np.uint64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return combine_hashes(mix64(keys[:, 0]), mix64(~keys[:, 1]))


def write_index_partition(
    folder: SharedFolder, partition_id: int, rows: pa.Table
) -> str:
    """Write the keys and locations in ``rows`` as one index partition and return its file name."""
    keys = _keys(rows)
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash(keys)
    slots["fingerprint"][slot_indices] = _fingerprints(keys)
    for name in LOCATION_COLUMNS:
        slots[name][slot_indices] = np.asarray(rows[name])
    serialized_hash = perfect_hash.to_bytes()
    pending_file = PendingFile(folder)
    pending_file.write(
        len(serialized_hash).to_bytes(8, "little") + serialized_hash + slots.tobytes()
    )
    return pending_file.finish(f"index-{partition_id:06d}", "mph")


class IndexPartition:
    """Reader for one index partition. Only the hash function is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        hash_size = int.from_bytes(file.read_at(8, 0), "little")
        self._function = PerfectHash.from_bytes(file.read_at(hash_size, 8))
        self._first_slot = 8 + hash_size

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def locate(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the ``rows`` whose key is in the index, with ``LOCATION_COLUMNS`` appended."""
        keys = _keys(rows)
        slots = self._read_slots(np.maximum(self._function(keys), 0))
        for name in LOCATION_COLUMNS:
            rows = rows.append_column(name, pa.array(slots[name].copy()))
        return rows.filter(slots["fingerprint"] == _fingerprints(keys))

    def _read_slots(self, slot_indices: np.ndarray) -> np.ndarray:
        if len(slot_indices) > _MAX_SINGLE_READS:
            data = self._file.read_at(
                self._file.size() - self._first_slot, self._first_slot
            )
            return np.frombuffer(data, SLOT_DTYPE)[slot_indices]
        offsets = (self._first_slot + slot_indices * SLOT_DTYPE.itemsize).tolist()
        return np.frombuffer(
            b"".join(self._file.read_at(SLOT_DTYPE.itemsize, pos) for pos in offsets),
            SLOT_DTYPE,
        )
