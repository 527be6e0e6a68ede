"""Tests that the stored rows scanned per micro-batch stay bounded as a stream's history grows."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pyarrow.dataset
import pytest

from cutline.queries import streams_sql
from cutline.queries.dataset import SCHEMAS, Dataset
from cutline.queries.streams import GRID_ORIGIN
from cutline.sources.parquet import stream_parquet
from cutline.store.keyed import KeyedTable
from cutline.streaming.labels import PurchaseLabelling
from cutline.streaming.windows import CustomerWindows, ProductWindows
from tests.builders import day, line, write_file
from tests.compare import assert_same_rows, run_sql

N_BATCHES = 24
JOBS = {
    "customers": (
        CustomerWindows,
        ["invoice_lines"],
        streams_sql.STREAMING_WINDOW_FEATURES,
    ),
    "products": (
        ProductWindows,
        ["telemetry"],
        streams_sql.STREAM_PRODUCT_INTERACTIONS,
    ),
    "labels": (
        PurchaseLabelling,
        ["entity_requests", "invoice_lines"],
        streams_sql.STREAM_PURCHASE_LABELS,
    ),
}


def write_synthetic_batch(dataset: Dataset, batch_id: int) -> None:
    """Write one constant-rate batch: ten days of sales and requests, half a day of telemetry."""
    ids = range(10 * batch_id, 10 * batch_id + 10)
    ids_with_dup = [ids[0] - 1, *ids]
    tables = {
        "invoice_lines": [
            line(n % 4, str(n // 24), day(n)) | {"line_id": n} for n in ids
        ],
        "entity_requests": [(n, n % 5, day(n + 0.5)) for n in ids],
        "telemetry": [
            (n, 1, day(n / 20), "search", "A", 1.0, day(n / 20)) for n in ids_with_dup
        ],
    }
    for name, rows in tables.items():
        write_file(f"{dataset.path(name)}/{batch_id}.parquet", SCHEMAS[name], rows)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run the jobs concurrently and map each name to (result, expected, rows scanned per batch)."""
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("steady")))
    for batch_id in range(N_BATCHES):
        write_synthetic_batch(dataset, batch_id)
        for path in Path(dataset.folder).glob(f"*/{batch_id}.parquet"):
            os.utime(path, (day(batch_id).timestamp(),) * 2)
    rows_scanned = Counter()
    original_scan = KeyedTable._scan

    def counting_scan(table, parts):
        for part in parts:
            rows_scanned[table._path] += pyarrow.dataset.dataset(
                f"{table._path}/{part}"
            ).count_rows()
        return original_scan(table, parts)

    def run_job(name):
        job_cls, tables, sql = JOBS[name]
        streams = [
            stream_parquet(
                spark, dataset.path(table), SCHEMAS[table], files_per_batch=1
            )
            for table in tables
        ]
        origin_args = [GRID_ORIGIN] if job_cls is CustomerWindows else []
        job = job_cls(*streams, f"{dataset.folder}/{name}", *origin_args)
        totals = [0]
        original_write_batch = job.write_batch

        def counting_write_batch(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            totals.append(
                sum(n for path, n in list(rows_scanned.items()) if job.job_dir in path)
            )

        job.write_batch = counting_write_batch
        return (
            job.drain(),
            run_sql(sql, dataset.folder),
            [b - a for a, b in pairwise(totals)],
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(KeyedTable, "_scan", counting_scan)
        return dict(zip(JOBS, pool.map(run_job, JOBS)))


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_rows_scanned_per_batch_stay_bounded(runs, name):
    result_df, expected, rows_scanned = runs[name]
    assert_same_rows(result_df, expected)
    assert len(rows_scanned) == N_BATCHES
    assert 0 < max(rows_scanned[-6:]) <= 1.1 * max(rows_scanned[10:16])
