"""Streaming feature pipeline from raw transaction messages to the offline views and serving table."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from cutline.config import WindowConfig
from cutline.features.customer import customer_features
from cutline.functions.time import micros_interval, timestamp_ntz_lit
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import (
    CUTOFF,
    CalendarCutoffs,
    UnboundedCutoffs,
    WindowBounds,
    time_span,
)
from cutline.operators.reshape import union_by_name
from cutline.session import cached, run_in_parallel
from cutline.sources.feed import get_accepted_lines
from cutline.sources.schemas import CUTOFF_CALENDAR, LONG, TIME, schema_of
from cutline.store.definitions import BEHAVIOR, build_rfm_view
from cutline.store.feature_store import FeatureStore
from cutline.store.keyed import KeyedTable
from cutline.store.online import ServingTable
from cutline.streaming.ingest import FeedIngestion

FIRST_PURCHASES = schema_of(customer_id=LONG, invoice_ts=TIME)


class LiveFeatures(FeedIngestion):
    """Incrementally update both customer views in ``store`` and ``serving`` to match a batch backfill.

    Cutoffs fall at whole steps from ``origin``. Each is published for all customers once a
    message is received at or after it. Late data is never dropped: the affected customer's
    published snapshots are recomputed from the stored lines in their windows and the first
    purchases table. A micro-batch that reaches no cutoff and has no late data only stores its lines.
    """

    def __init__(
        self,
        messages: DataFrame,
        job_dir: str,
        origin: datetime,
        windows: WindowConfig = WindowConfig(),
    ) -> None:
        super().__init__(messages, job_dir)
        views = [
            replace(view, created_field="created_timestamp").upserted_in(job_dir)
            for view in (build_rfm_view(windows.window_days), BEHAVIOR)
        ]
        self.store = FeatureStore(self.spark, views)
        self.serving = ServingTable(self.store, f"{job_dir}/serving")
        self._grid = UnboundedCutoffs(origin, windows)
        self._log = KeyedTable(
            self.spark,
            f"{job_dir}/log",
            self._line_schema,
            ["message_id"],
            dated_by="invoice_ts",
        )
        self._first_purchases = KeyedTable(
            self.spark,
            f"{job_dir}/first_purchases",
            FIRST_PURCHASES,
            ["customer_id"],
            _get_first_purchases,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        self.store.register(self.job_dir)
        return super().start(every)

    def write_messages(self, parsed_df: DataFrame, batch_id: int) -> None:
        new_lines = get_accepted_lines(parsed_df).where(isnotnull("invoice_ts"))
        run_in_parallel(
            self.spark,
            [
                partial(super().write_messages, parsed_df, batch_id),
                partial(
                    self._store_lines,
                    new_lines,
                    time_span(parsed_df, "received_ts").last,
                    batch_id,
                ),
                partial(
                    self._first_purchases.upsert,
                    _get_first_purchases(filter_purchases(new_lines)),
                    batch_id,
                ),
            ],
        )
        previous_ts, current_ts = map(
            datetime.fromisoformat, self._log.progress()["clock"]
        )
        late = self._grid.assign(new_lines, "invoice_ts").where(
            col(CUTOFF) <= timestamp_ntz_lit(previous_ts)
        )
        pending_updates = [
            (self._reached(previous_ts, current_ts), None),
            (self._corrected(late, previous_ts), late.select("customer_id")),
        ]
        # Offset by the batch ID so publish timestamps strictly increase even if the clock does not advance.
        published_at = timestamp_ntz_lit(current_ts) + micros_interval(batch_id)
        if feature_dfs := [
            self._features(cutoffs, customers)
            for cutoffs, customers in pending_updates
            if cutoffs
        ]:
            with cached(
                union_by_name(feature_dfs).withColumn("created_timestamp", published_at)
            ) as features:
                self._publish(features, batch_id)

    def result(self) -> DataFrame:
        """Return the current contents of the serving table."""
        return self.serving.read()

    def _store_lines(
        self, lines: DataFrame, max_received_ts: datetime | None, batch_id: int
    ) -> None:
        """Upsert the lines and record the clock before and after the batch, so a replay can recover both."""
        previous_ts = datetime.fromisoformat(
            self._log.progress().get("clock", [str(datetime.min)])[-1]
        )
        self._log.upsert(
            lines,
            batch_id,
            clock=[
                str(previous_ts),
                str(max(previous_ts, max_received_ts or previous_ts)),
            ],
        )

    def _reached(self, previous_ts: datetime, current_ts: datetime) -> set[datetime]:
        """Return the cutoffs in ``(previous_ts, current_ts]`` with stored lines in or near their windows."""
        dates = pa.table({"day": pa.array(self._log.dates(), pa.string())})
        day_starts = self.spark.createDataFrame(dates).select(col("day").cast(TIME))
        candidates = self._grid.assign(
            day_starts, "day", WindowBounds(self._grid.windows.window_days + 1)
        )
        return _collect_cutoffs_until(
            candidates.where(col(CUTOFF) > timestamp_ntz_lit(previous_ts)), current_ts
        )

    def _corrected(self, late: DataFrame, previous_ts: datetime) -> set[datetime]:
        """Return the published cutoffs that have late data in their window or follow a new first purchase."""
        cutoffs = _collect_cutoffs_until(late, previous_ts)
        if not cutoffs:
            return cutoffs
        first_purchases = self._first_purchases.matching(late)
        updated_customers = first_purchases.join(
            filter_purchases(late), FIRST_PURCHASES.names, "semi"
        ).select("customer_id")
        rfm_table = self.store.views[0].keyed_table(self.spark)
        partition_dates = {
            day for day in rfm_table.dates() if day >= str(min(cutoffs).date())
        }
        return cutoffs | _collect_cutoffs_until(
            rfm_table.read(partition_dates, among=updated_customers), previous_ts
        )

    def _features(
        self, cutoffs: Collection[datetime], customers: DataFrame | None
    ) -> DataFrame:
        window_days = self._grid.windows.window_days
        end_ordinals = [cutoff.toordinal() for cutoff in cutoffs]
        window_ordinals = {
            n for end in end_ordinals for n in range(max(end - window_days, 1), end + 1)
        }
        lines = self._log.read(
            {str(date.fromordinal(n)) for n in window_ordinals}, customers
        )
        columns = [end_ordinals, list(cutoffs), [window_days] * len(end_ordinals)]
        calendar = pa.table(columns, names=CUTOFF_CALENDAR.names)
        return customer_features(
            lines.withColumnRenamed("message_id", "line_id"),
            CalendarCutoffs(self.spark.createDataFrame(calendar, CUTOFF_CALENDAR)),
            self._first_purchases.read(among=customers).withColumn(
                "is_cancellation", lit(False)
            ),
        )

    def _publish(self, features: DataFrame, batch_id: int) -> None:
        rows_by_view = dict(
            zip(self.store.views, (features, features.where("frequency > 0")))
        )
        upserts = [
            partial(view.keyed_table(self.spark).upsert, rows_by_view[view], batch_id)
            for view in rows_by_view
        ]
        run_in_parallel(
            self.spark, [*upserts, partial(self.serving.push, rows_by_view, batch_id)]
        )


def _get_first_purchases(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.min("invoice_ts").alias("invoice_ts"))


def _collect_cutoffs_until(df: DataFrame, max_cutoff: datetime) -> set[datetime]:
    cutoffs = (
        df.where(col(CUTOFF) <= timestamp_ntz_lit(max_cutoff)).select(CUTOFF).distinct()
    )
    return {cutoff for (cutoff,) in cutoffs.collect()}
