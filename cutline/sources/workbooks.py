"""Reader for spreadsheet exports, which are decoded in parallel on the executors.

An xlsx file is not splittable, but the format limits a sheet to about a million rows, so the job
scales with the number of files.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cutline.files import walk_files
from cutline.functions.parsing import parse_serial_time
from cutline.operators.cleaning import clean_lines
from cutline.session import SHUFFLE_PARTITIONS, new_scratch_dir
from cutline.sources import xlsx
from cutline.sources.fields import (
    FIELD_TO_COLUMN,
    FIELDS,
    OK,
    REJECTED,
    REQUIRED_FIELDS,
    UNATTRIBUTED,
    cast_raw_fields,
)
from cutline.sources.schemas import LONG, STRING, WORKBOOKS, conform, schema_of

MAX_ROWS_PER_SHEET = 2**20
FILES_PER_TASK = 100
FILES_PER_LISTING = 100_000
ROWS_PER_BATCH = 10_000

UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"

_DECODED = schema_of(
    workbook_id=LONG,
    file_name=STRING,
    file_status=STRING,
    reason=STRING,
    row_no=LONG,
    raw=schema_of(**dict.fromkeys(FIELDS, STRING)),
)

cloudpickle.register_pickle_by_value(xlsx)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode workbooks into typed sheet rows with a ``status``, plus one status row per file.

    The file-level row has a null ``row_no`` and a status of ok, unreadable or bad_header. A
    partially corrupt file yields no sheet rows at all and never fails the job.
    """
    workbooks = conform(workbooks, WORKBOOKS, "workbooks")
    return _decode(workbooks.repartition(_get_num_partitions(workbooks), "workbook_id"))


def decode_workbook_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode all xlsx files under ``input_dir`` like ``decode_workbooks``, with IDs in path order.

    The extension is case-insensitive. Spark's scan skips empty files and names that start with
    ``_`` or ``.``, so the files are listed separately to quarantine these instead of dropping
    them. The shuffle for the join with that listing also distributes the files across tasks.
    """
    listing = _list_workbooks(spark, input_dir)
    reader = spark.read.format("binaryFile")
    files = reader.load(
        input_dir, pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    contents = files.select(col("path").alias("file_name"), "content")
    num_partitions = _get_num_partitions(listing)
    listing, contents = (
        df.repartition(num_partitions, "file_name") for df in (listing, contents)
    )
    joined = listing.hint("shuffle_hash").join(contents, "file_name", "left")
    return _decode(joined.select(*WORKBOOKS.names))


def make_sheet_decoder() -> (
    Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` decoder, which yields batches of at most ``ROWS_PER_BATCH`` rows.

    Each file's batches are buffered in Arrow's compact format until the whole file has been read.
    """
    schema = to_arrow_schema(_DECODED)

    def iter_records(content: bytes) -> Iterator[dict]:
        rows = xlsx.iter_first_sheet_rows(content)
        row_no, header = next(rows, (1, {}))
        column_by_name = {
            name: column for column, name in reversed(header.items()) if row_no == 1
        }
        if missing := [
            field for field in REQUIRED_FIELDS if field not in column_by_name
        ]:
            yield {
                "file_status": BAD_HEADER,
                "reason": f"no header {', '.join(missing)}",
            }
        else:
            yield {"file_status": OK}
        columns = [column_by_name.get(field) for field in FIELDS]
        # Read all rows even if the header is invalid, to detect a corrupt file.
        for row_no, cell_values in rows:
            if not missing:
                yield {"row_no": row_no, "raw": tuple(map(cell_values.get, columns))}

    def decode_file(metadata: dict, content: bytes | None) -> list[pa.RecordBatch]:
        def to_batch(records: Iterable[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [metadata | record for record in records], schema
            )

        reason = "no content, or a name that hides the file from Spark"
        try:
            if content is not None:
                return [
                    to_batch(chunk)
                    for chunk in batched(iter_records(content), ROWS_PER_BATCH)
                ]
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt archives and malformed XML raise many unrelated exception types.
            reason = f"{type(error).__name__}: {error}"
        return [to_batch([{"file_status": UNREADABLE, "reason": reason}])]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for metadata, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                yield from decode_file(metadata, content.as_py())

    return decode


def get_valid_lines(decoded: DataFrame) -> DataFrame:
    """Return cleaned invoice lines from the decoded sheet rows with status ``ok``."""
    valid_rows = decoded.where(isnotnull("row_no") & (col("status") == OK))
    return clean_lines(
        valid_rows.select("workbook_id", "row_no", *FIELD_TO_COLUMN.values())
    )


def get_quarantined_rows(decoded: DataFrame) -> DataFrame:
    """Return skipped files and rejected rows, with the reason and each row's raw cell values."""
    quarantined = decoded.where(isnotnull("reason"))
    return quarantined.select(
        "workbook_id", "file_name", "row_no", "status", "reason", "raw"
    )


def manifest(decoded: DataFrame) -> DataFrame:
    """Return one row per file, with the file status and row counts by status."""
    is_sheet_row = isnotnull("row_no")
    status = col("status")
    return decoded.groupBy("workbook_id", "file_name").agg(
        F.max(when(~is_sheet_row, status)).alias("status"),
        count("row_no").alias("n_rows"),
        count_if(status == REJECTED).alias("n_rejected"),
        count_if(status == UNATTRIBUTED).alias("n_unattributed"),
        count_if(is_sheet_row & (status == OK)).alias("n_kept"),
    )


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that sorts by file, then row, used to pick each invoice's timestamp."""
    return lines.withColumn("line_id", struct("workbook_id", "row_no"))


def _list_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List xlsx files with sequential IDs, writing the listing in chunks to limit memory use."""
    schema = WORKBOOKS[:2]
    path = new_scratch_dir(spark, "listing")
    uris = (
        uri for uri in walk_files(spark, input_dir) if uri.lower().endswith(".xlsx")
    )
    chunks = batched(enumerate(uris, start=1), FILES_PER_LISTING)
    for chunk in chain([next(chunks, ())], chunks):
        columns = [[workbook_id for workbook_id, _ in chunk], [uri for _, uri in chunk]]
        table = pa.table(columns, schema=to_arrow_schema(schema))
        spark.createDataFrame(table, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _get_num_partitions(workbooks: DataFrame) -> int:
    """Pick a partition count to spread files evenly, as decoding costs far more than shuffling."""
    spark = workbooks.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        max(num_cores, min(max_partitions, workbooks.count() // FILES_PER_TASK))
        if max_partitions > num_cores
        else num_cores
    )


def _decode(workbooks: DataFrame) -> DataFrame:
    decoded = cast_raw_fields(
        workbooks.mapInArrow(make_sheet_decoder(), _DECODED), parse_serial_time
    )
    return decoded.withColumn("status", coalesce("file_status", "status")).drop(
        "file_status"
    )
