"""Tests that a stream's output file count scales with date partitions rather than tasks."""

import json
from pathlib import Path

from cutline.sources.parquet import stream_parquet
from cutline.sources.schemas import INVOICE_FEED
from cutline.streaming.live import LiveFeatures
from tests.builders import day, write_file


def test_batch_writes_one_file_per_small_date_partition(spark, folder):
    def make_message(n):
        """Build a synthetic sale message dated on one of three days."""
        sale = {
            "InvoiceNo": str(n),
            "InvoiceDate": str(day(1 + n % 3)),
            "CustomerID": n,
        }
        return n, day(5), json.dumps(sale)

    write_file(f"{folder}/feed/0.parquet", INVOICE_FEED, map(make_message, range(200)))
    messages_df = stream_parquet(spark, f"{folder}/feed", INVOICE_FEED)
    LiveFeatures(messages_df, f"{folder}/job", day(0)).drain()
    partition_dirs = list(Path(folder, "job/log").glob("part-*/snapshot_date=*"))
    assert [len(list(path.glob("*.parquet"))) for path in partition_dirs] == [1, 1, 1]
    assert spark.read.parquet(*map(str, partition_dirs)).count() == 200
