"""Tests that streaming jobs match batch results on chunked, out-of-order input across restarts."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cutline.model.tree_table import TreeTable
from cutline.plans.backfill import read_offline_and_serving
from cutline.queries import streams_sql
from cutline.queries.dataset import SCHEMAS, Dataset
from cutline.queries.streams import GRID_ORIGIN
from cutline.sources import workbooks
from cutline.sources.parquet import stream_parquet
from cutline.sources.schemas import SchemaError
from cutline.store.feature_store import FeatureStore
from cutline.store.keyed import KeyedTable
from cutline.store.online import ServingTable
from cutline.streaming.ingest import FeedIngestion, WorkbookIngestion
from cutline.streaming.job import STATE_STORE_DEFAULTS
from cutline.streaming.labels import PurchaseLabelling
from cutline.streaming.live import LiveFeatures
from cutline.streaming.serving import FeatureServing, OnlineUpsert, RequestScoring
from cutline.streaming.totals import CustomerTotals, DecayedActivity
from cutline.streaming.windows import CustomerWindows, ProductWindows
from tests.builders import at, day, line, write_file, write_log
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.stops import inject_failure_once

N_CHUNKS = 3


class ChunkedFileSource:
    """File source that writes randomly ordered table rows to input directories in chunks."""

    def __init__(self, dataset: Dataset, base_dir: Path, monkeypatch) -> None:
        self.data = dataset
        self.job_dir = str(base_dir / "job")
        self._folder = base_dir
        self._monkeypatch = monkeypatch

    def stream(self, table: str):
        schema = SCHEMAS.get(table) or self.data.products.schema
        return stream_parquet(
            self.data.spark, f"{self._folder}/{table}", schema, files_per_batch=1
        )

    def job(self, kind, *tables: str, **options):
        return kind(*map(self.stream, tables), self.job_dir, **options)

    def run(self, kind, *tables: str, **options):
        """Fail the job after it writes its second batch, then add the last chunk and restart."""
        self._deliver(tables, range(N_CHUNKS - 1))
        job = self.job(kind, *tables, **options)
        inject_failure_once(
            self._monkeypatch, job, "write_batch", call_no=2, after=True
        )
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.drain()
        self._deliver(tables, [N_CHUNKS - 1])
        return self.job(kind, *tables, **options).drain()

    def side_table(self, name: str):
        return self.data.spark.read.parquet(f"{self.job_dir}/{name}").drop("batch_id")

    def expect(self, result_df, sql: str) -> None:
        expected = run_sql(sql, self.data.folder)
        assert expected.num_rows
        assert_same_rows(result_df.select(expected.column_names), expected)

    def _deliver(self, tables, chunk_ids) -> None:
        for table in tables:
            rows = pq.read_table(self.data.path(table))
            permutation = random.Random(0).sample(range(len(rows)), len(rows))
            (self._folder / table).mkdir(exist_ok=True)
            for chunk_id in chunk_ids:
                path = self._folder / table / f"{chunk_id}.parquet"
                pq.write_table(rows.take(permutation[chunk_id::N_CHUNKS]), path)


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path, monkeypatch):
    return ChunkedFileSource(Dataset(spark, awkward_dir), tmp_path, monkeypatch)


def test_feed_ingestion(inbox):
    result_df = inbox.run(FeedIngestion, "invoice_feed")
    inbox.expect(result_df, streams_sql.STREAM_INGEST_FEED)
    rejected_sql = f"""SELECT DISTINCT message_id, payload FROM invoice_feed
                   JOIN ({streams_sql.STREAM_INGEST_FEED}) USING (message_id)
                   WHERE status = 'rejected'"""
    inbox.expect(
        inbox.side_table("quarantine").where("reason IS NOT NULL"), rejected_sql
    )


def test_live_features(inbox):
    inbox.run(LiveFeatures, "invoice_feed", origin=GRID_ORIGIN)
    job = inbox.job(LiveFeatures, "invoice_feed", origin=GRID_ORIGIN)
    inbox.expect(
        read_offline_and_serving(job.store, job.serving),
        streams_sql.STREAM_FEED_TO_STORES,
    )


def test_elapsed_cutoffs_are_published_and_updated_by_late_data(
    spark, inbox, tmp_path, monkeypatch
):
    def write_message(message_id, received, sold):
        sale = {
            "InvoiceNo": message_id,
            "CustomerID": 7,
            "InvoiceDate": sold and str(day(sold)),
        }
        message = message_id, day(received), json.dumps(sale)
        write_file(
            tmp_path / f"invoice_feed/{message_id}.parquet",
            SCHEMAS["invoice_feed"],
            [message],
        )

    def run_and_read_stores():
        job = inbox.job(LiveFeatures, "invoice_feed", origin=GRID_ORIGIN)
        job.drain()
        stores_df = read_offline_and_serving(
            FeatureStore.load(spark, inbox.job_dir), job.serving
        )
        return [
            row[2:]
            for row in collect_sorted_tuples(
                stores_df, "store", "rfm_ts", "frequency", "tenure_days"
            )
        ]

    write_message(1, received=10, sold=10)
    assert run_and_read_stores() == []
    write_message(2, received=60, sold=None)
    assert run_and_read_stores() == [(1, 20), (1, 50), (1, 50)]
    write_message(3, received=61, sold=-45)
    inject_failure_once(monkeypatch, ServingTable, "push")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_and_read_stores()
    assert run_and_read_stores() == [(1, 15), (1, 45), (2, 75), (1, 105), (1, 105)]


def test_workbook_ingestion(spark, medium_dir, tmp_path, monkeypatch):
    source = ChunkedFileSource(Dataset(spark, medium_dir), tmp_path, monkeypatch)
    result_df = source.run(WorkbookIngestion, "workbooks")
    decoded_df = workbooks.decode_workbooks(source.data.table("workbooks"))
    assert_same_rows(result_df, workbooks.manifest(decoded_df))
    assert_same_rows(source.side_table("lines"), workbooks.get_valid_lines(decoded_df))
    assert (
        source.side_table("quarantine").count()
        == workbooks.get_quarantined_rows(decoded_df).count()
    )


def test_customer_totals(spark, inbox):
    result_df = inbox.run(CustomerTotals, "invoice_lines")
    inbox.expect(result_df, streams_sql.STREAM_CUSTOMER_TOTALS)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_decayed_activity(inbox):
    result_df = inbox.run(DecayedActivity, "telemetry")
    inbox.expect(result_df, streams_sql.STREAM_DECAYED_ACTIVITY)
    assert result_df.where("decayed_events NOT BETWEEN 1 AND n_events").isEmpty()


def test_customer_windows(spark, inbox):
    result_df = inbox.run(CustomerWindows, "invoice_lines", origin=GRID_ORIGIN)
    inbox.expect(result_df, streams_sql.STREAMING_WINDOW_FEATURES)
    late_sql = """SELECT line_id FROM invoice_lines
              WHERE customer_id IS NOT NULL AND loaded_ts > invoice_ts + INTERVAL 7 DAY"""
    inbox.expect(inbox.side_table("late"), late_sql)

    job = inbox.job(CustomerWindows, "invoice_lines", origin=GRID_ORIGIN)
    store = FeatureStore(spark, [job.view])
    retrieved_df = store.retrieve(
        result_df.select("customer_id", "event_timestamp"), store.feature_refs
    )
    assert_same_rows(retrieved_df, result_df)


def test_product_windows(inbox):
    result_df = inbox.run(ProductWindows, "telemetry")
    inbox.expect(result_df, streams_sql.STREAM_PRODUCT_INTERACTIONS)
    late_sql = """SELECT DISTINCT * FROM telemetry
              WHERE stock_code IS NOT NULL AND received_ts > event_ts + INTERVAL 3 DAY"""
    inbox.expect(inbox.side_table("late"), late_sql)


def test_customer_windows_handle_extreme_quantities_and_partial_writes(
    inbox, tmp_path, monkeypatch
):
    for name in "ab":
        write_log(
            tmp_path / f"invoice_lines/{name}.parquet",
            [line(1, "1", day(0), 2**62)] * 2,
        )
    inject_failure_once(monkeypatch, KeyedTable, "upsert", call_no=4)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        inbox.job(CustomerWindows, "invoice_lines", origin=GRID_ORIGIN).drain()
    windows_df = inbox.job(CustomerWindows, "invoice_lines", origin=GRID_ORIGIN).drain()
    assert (
        collect_sorted_tuples(windows_df, "frequency", "monetary") == [(1, 2.0**64)] * 3
    )


def test_streams_handle_extreme_timestamps(inbox, tmp_path):
    for i, ts in enumerate([at("9999-12-31"), at("0001-01-01"), at("9999-12-31")]):
        event = (i, 1, ts, "search", "A", 1.0, min(ts, day(0)))
        request = (i, 1, ts)
        for table, row in {"telemetry": event, "entity_requests": request}.items():
            write_file(tmp_path / f"{table}/{i}.parquet", SCHEMAS[table], [row])
        write_log(tmp_path / f"invoice_lines/{i}.parquet", [line(2, "1", ts)])
    products_df = inbox.job(ProductWindows, "telemetry").drain()
    assert collect_sorted_tuples(products_df, "n_events") == [(1,)] * 7 + [(2,)] * 7
    inbox.job_dir = f"{tmp_path}/labels"
    labels_df = inbox.job(PurchaseLabelling, "entity_requests", "invoice_lines").drain()
    assert collect_sorted_tuples(labels_df, "status") == [
        ("not_purchased",),
        ("pending",),
        ("pending",),
    ]


def test_online_upsert(inbox):
    result_df = inbox.run(OnlineUpsert, "product_snapshots", view=inbox.data.products)
    inbox.expect(result_df, streams_sql.STREAM_ONLINE_UPSERT)
    with pytest.raises(SchemaError):
        inbox.job(OnlineUpsert, "product_snapshots", view=inbox.data.rfm)


def test_feature_serving(inbox):
    store = inbox.data.store_of(inbox.data.behavior)
    served_df = inbox.run(FeatureServing, "entity_requests", store=store)
    served_df = served_df.withColumnRenamed("behavior_ts", "feature_ts")
    inbox.expect(served_df, streams_sql.STREAM_FEATURE_RETRIEVAL)


def test_request_scoring(inbox):
    store = inbox.data.customer_store
    model = TreeTable.read(inbox.data.table("tree_nodes"), store.feature_names)
    result_df = inbox.run(RequestScoring, "entity_requests", store=store, model=model)
    inbox.expect(result_df, streams_sql.STREAM_SCORE_REQUESTS)
    incomplete_sql = """SELECT * FROM entity_requests
                    WHERE customer_id IS NULL OR event_timestamp IS NULL"""
    inbox.expect(inbox.side_table("quarantine"), incomplete_sql)


def test_purchase_labels(inbox):
    result_df = inbox.run(PurchaseLabelling, "entity_requests", "invoice_lines")
    inbox.expect(result_df, streams_sql.STREAM_PURCHASE_LABELS)


def test_label_is_updated_as_invoice_lines_arrive(inbox, tmp_path):
    write_file(
        tmp_path / "entity_requests/0.parquet",
        SCHEMAS["entity_requests"],
        [(1, 7, day(0))],
    )

    def ingest_and_label(name, *lines):
        write_log(tmp_path / f"invoice_lines/{name}.parquet", lines)
        labels_df = inbox.job(
            PurchaseLabelling, "entity_requests", "invoice_lines"
        ).drain()
        return collect_sorted_tuples(labels_df, "status", "first_purchase_ts")

    assert ingest_and_label("nothing") == [("pending", None)]
    assert ingest_and_label("closing", line(8, "C1", day(30))) == [
        ("not_purchased", None)
    ]
    assert ingest_and_label("anonymous", line(None, "2", day(5))) == [
        ("not_purchased", None)
    ]
    assert ingest_and_label("late", line(7, "3", day(20))) == [("purchased", day(20))]
    assert ingest_and_label("later", line(7, "4", day(0))) == [("purchased", day(0))]


def test_running_job_ingests_new_file_with_old_modification_time(inbox, tmp_path):
    write_log(tmp_path / "invoice_lines/new.parquet", [line(1, "1", day(9))])
    old_file = Path(write_log(tmp_path / "old.parquet", [line(1, "2", day(0))]))
    os.utime(old_file, (day(0).timestamp(),) * 2)
    job = inbox.job(CustomerTotals, "invoice_lines")
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        (tmp_path / "invoice_lines/old.parquet").hardlink_to(old_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result()) == [(1, day(0), day(9), 2, 0, 2.0)]
