"""Streaming ingestion of messages and spreadsheet exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cutline.operators.reshape import union_by_name
from cutline.session import cached
from cutline.sources import workbooks as sheets
from cutline.sources.feed import get_accepted_lines, parse_messages
from cutline.sources.fields import OK, REJECTED, UNATTRIBUTED
from cutline.sources.schemas import (
    INVOICE_FEED,
    LONG,
    STRING,
    WORKBOOKS,
    conform,
    schema_of,
)
from cutline.streaming.job import StreamJob
from cutline.streaming.state import deduplicate_stream

MANIFEST = schema_of(
    workbook_id=LONG,
    file_name=STRING,
    status=STRING,
    n_rows=LONG,
    n_rejected=LONG,
    n_unattributed=LONG,
    n_kept=LONG,
)


class FeedIngestion(StreamJob):
    """Deduplicate messages and route each to ``lines``, ``unattributed`` or ``quarantine``.

    A message can be redelivered at any time, so all message ids are kept in state. Payloads
    bypass the state store and are matched to the new ids within each micro-batch.
    """

    output_mode = "update"

    def __init__(self, messages: DataFrame, job_dir: str) -> None:
        messages = conform(messages, INVOICE_FEED, "feed")
        new_ids = deduplicate_stream(messages, ["message_id"]).withColumn(
            "is_new", lit(True)
        )
        super().__init__(union_by_name([messages, new_ids]), job_dir)
        self._line_schema = get_accepted_lines(parse_messages(messages)).schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.max(name).alias(name) for name in ("received_ts", "payload", "is_new")
        ]
        new_messages = batch.groupBy("message_id").agg(*agg_exprs).where("is_new")
        with cached(parse_messages(new_messages)) as parsed:
            self.write_messages(parsed, batch_id)

    def write_messages(self, parsed: DataFrame, batch_id: int) -> None:
        """Append a batch's parsed, deduplicated messages to the table for their status."""
        status = col("status")
        self.append(
            batch_id,
            lines=get_accepted_lines(parsed),
            unattributed=parsed.where(status == UNATTRIBUTED).select(
                *INVOICE_FEED.names
            ),
            quarantine=parsed.where(status == REJECTED).select(
                *INVOICE_FEED.names, "reason"
            ),
        )

    def result(self) -> DataFrame:
        """Return each message's status, with its cleaned invoice line if it was accepted."""
        id_schema = schema_of(message_id=LONG)
        dfs_by_status = {
            OK: self.appended("lines", self._line_schema),
            UNATTRIBUTED: self.appended("unattributed", id_schema),
            REJECTED: self.appended("quarantine", id_schema),
        }
        return union_by_name(
            [
                df.select("message_id", lit(status).alias("status"), *df.columns[1:])
                for status, df in dfs_by_status.items()
            ]
        )


class WorkbookIngestion(StreamJob):
    """Append workbook rows to ``lines`` or ``quarantine``, and record each file in ``manifest``."""

    def __init__(self, workbooks: DataFrame, job_dir: str) -> None:
        super().__init__(conform(workbooks, WORKBOOKS, "workbooks"), job_dir)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(sheets.decode_workbooks(batch)) as decoded:
            self.append(
                batch_id,
                lines=sheets.get_valid_lines(decoded),
                quarantine=sheets.get_quarantined_rows(decoded),
                manifest=sheets.manifest(decoded),
            )

    def result(self) -> DataFrame:
        """Return the manifest: each file's status and row counts by outcome."""
        return self.appended("manifest", MANIFEST)
