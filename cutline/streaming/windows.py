"""Sliding-window feature views, updated incrementally from a stream.

Lateness is based on each row's event time and arrival time, not on a watermark. A watermark depends
on batch boundaries, and one device clock running ahead would make it drop on-time rows.
Instead, each micro-batch computes partial aggregates using the batch feature definitions and merges
them into the stored snapshots. Deduplication state is looked up by date and key, so the cost of a
batch does not grow with history. The view also includes windows that are still open.
"""

from abc import abstractmethod
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit
from pyspark.sql.types import StructType

from cutline.config import WindowConfig
from cutline.features.customer import window_rfm
from cutline.features.interactions import product_interactions
from cutline.features.orders import filter_order_lines
from cutline.functions.numbers import null_to_zero
from cutline.functions.time import EPOCH, days
from cutline.operators.cleaning import prepare_lines
from cutline.operators.cutoffs import CUTOFF, UnboundedCutoffs
from cutline.session import run_in_parallel
from cutline.sources.schemas import LONG, STRING, TIME, schema_of
from cutline.store.definitions import PRODUCT_INTERACTIONS, build_window_rfm_view
from cutline.store.keyed import KeyedTable
from cutline.store.views import FeatureView
from cutline.streaming.job import StreamJob


class SlidingWindowJob(StreamJob):
    """Merge snapshots into ``view``, and append late rows to the ``late`` table.

    ``sighting`` is the schema of the deduplication key; its last column must be a timestamp.
    """

    sighting: StructType

    def __init__(
        self,
        rows: DataFrame,
        job_dir: str,
        view: FeatureView,
        delay: Column,
        lateness_days: int,
    ) -> None:
        super().__init__(rows, job_dir)
        self.view = view.upserted_in(job_dir)
        self._is_late = coalesce(delay > days(lateness_days), lit(False))
        keys = self.sighting.names
        self._seen = KeyedTable(
            self.spark,
            f"{job_dir}/seen",
            StructType(list(self.sighting)).add("first_batch", LONG),
            keys,
            lambda df: df.groupBy(*keys).agg(F.min("first_batch").alias("first_batch")),
            dated_by=keys[-1],
        )

    @abstractmethod
    def sightings(self, batch: DataFrame) -> DataFrame:
        """Return the rows that supply the batch's deduplication keys."""

    @abstractmethod
    def effects(
        self, batch: DataFrame, seen_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's feature deltas and late rows, given keys seen in earlier batches."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = self.sightings(batch).select(*self.sighting.names).distinct()
        # A replayed batch may have already stored its own keys; don't treat those as duplicates.
        seen_keys = self._seen.matching(dedup_keys).where(col("first_batch") < batch_id)
        deltas, late_rows = self.effects(batch, seen_keys)
        keys_with_batch_id = dedup_keys.withColumn(
            "first_batch", lit(batch_id).cast(LONG)
        )
        run_in_parallel(
            self.spark,
            [
                partial(self.append, batch_id, late=late_rows),
                partial(self.view.keyed_table(self.spark).upsert, deltas, batch_id),
                partial(self._seen.upsert, keys_with_batch_id, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self.view.read(self.spark)


class CustomerWindows(SlidingWindowJob):
    """Compute recency, frequency and spend from transactions, at whole steps from ``origin``."""

    sighting = schema_of(customer_id=LONG, invoice_no=STRING, event_timestamp=TIME)

    def __init__(
        self,
        raw_lines: DataFrame,
        job_dir: str,
        origin: datetime,
        windows: WindowConfig = WindowConfig(),
        lateness_days: int = 7,
    ) -> None:
        view = build_window_rfm_view(windows.window_days)
        delay = col("loaded_ts") - col("invoice_ts")
        super().__init__(prepare_lines(raw_lines), job_dir, view, delay, lateness_days)
        self._cutoffs = UnboundedCutoffs(origin, windows)

    def sightings(self, batch: DataFrame) -> DataFrame:
        return self._cutoffs.assign(
            filter_order_lines(batch.where(~self._is_late)), "invoice_ts"
        )

    def effects(
        self, batch: DataFrame, seen_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return RFM deltas and late rows. Frequency counts each order only once per window."""
        duplicate_counts = seen_keys.groupBy("customer_id", CUTOFF).agg(
            count("*").alias("n_recounted")
        )
        deltas = (
            window_rfm(batch.where(~self._is_late), self._cutoffs)
            .join(duplicate_counts, ["customer_id", CUTOFF], "left")
            .withColumn("frequency", col("frequency") - null_to_zero("n_recounted"))
        )
        return deltas, batch.where(self._is_late)


class ProductWindows(SlidingWindowJob):
    """Count each product's events, views and cart additions over windows ending each midnight."""

    sighting = schema_of(event_id=LONG, event_ts=TIME)

    def __init__(
        self,
        telemetry: DataFrame,
        job_dir: str,
        window_days: int = 7,
        lateness_days: int = 3,
    ) -> None:
        events = telemetry.where(isnotnull("stock_code") & isnotnull("event_ts"))
        delay = col("received_ts") - col("event_ts")
        super().__init__(events, job_dir, PRODUCT_INTERACTIONS, delay, lateness_days)
        self._cutoffs = UnboundedCutoffs(EPOCH, WindowConfig(window_days, step_days=1))

    def sightings(self, batch: DataFrame) -> DataFrame:
        return batch

    def effects(
        self, batch: DataFrame, seen_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return interaction deltas and late events, deduplicating redelivered events in both."""
        new_events = batch.join(seen_keys, "event_id", "anti")
        deltas = product_interactions(new_events.where(~self._is_late), self._cutoffs)
        return deltas, new_events.where(self._is_late).distinct()
