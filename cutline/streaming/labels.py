"""Label a stream of requests using the transaction stream."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, least, when

from cutline.config import WindowConfig
from cutline.features.labels import horizon_complete, with_next_purchase
from cutline.features.on_demand import is_valid_request
from cutline.operators.cleaning import prepare_lines, filter_purchases
from cutline.operators.cutoffs import CUTOFF, time_span
from cutline.operators.reshape import union_by_name
from cutline.session import run_in_parallel
from cutline.sources.schemas import LONG, STRING, TIME, schema_of
from cutline.store.keyed import KeyedTable
from cutline.store.tables import collect_distinct_dates
from cutline.streaming.job import StreamJob

LABELS = schema_of(
    request_id=LONG,
    customer_id=LONG,
    event_timestamp=TIME,
    first_purchase_ts=TIME,
    status=STRING,
)
PURCHASES = schema_of(customer_id=LONG, invoice_ts=TIME)
PENDING = "pending"

_REQUEST_COLUMNS = ("request_id", "customer_id", CUTOFF)


class PurchaseLabelling(StreamJob):
    """Maintain each request's label: purchased, not_purchased or pending.

    Either side may arrive first, and late rows are never dropped. A stream-stream join would need
    unbounded state for both sides and match every request of a reseller to each of their purchases.
    Instead, the streams are unioned and each micro-batch runs two as-of joins: new requests against
    stored purchases, and stored labels against new purchases. Both tables are partitioned by date,
    and a batch reads only the partitions within one label horizon of its rows.
    """

    def __init__(
        self,
        requests: DataFrame,
        raw_lines: DataFrame,
        job_dir: str,
        horizon_days: int = WindowConfig.horizon_days,
    ) -> None:
        valid_requests = requests.where(is_valid_request()).select(*_REQUEST_COLUMNS)
        lines = prepare_lines(raw_lines).select(
            "customer_id", "invoice_ts", "is_cancellation"
        )
        super().__init__(union_by_name([valid_requests, lines]), job_dir)
        self._horizon_days = horizon_days
        self._labels = KeyedTable(
            self.spark, f"{job_dir}/labels", LABELS, ["request_id"], dated_by=CUTOFF
        )
        self._purchases = KeyedTable(
            self.spark,
            f"{job_dir}/purchases",
            PURCHASES,
            PURCHASES.names,
            dated_by="invoice_ts",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        purchases = filter_purchases(batch).select(*PURCHASES.names).distinct()
        saved_log_end = self._labels.progress().get("log_end")
        prev_log_end = (
            datetime.fromisoformat(saved_log_end) if saved_log_end else datetime.min
        )
        log_end = max(prev_log_end, time_span(batch, "invoice_ts").last or prev_log_end)

        updates = [
            self._first_labels(
                batch.where(isnotnull(CUTOFF)).select(*_REQUEST_COLUMNS), purchases
            )
        ]
        if saved_log_end:
            updates.append(self._revised_labels(purchases, prev_log_end, log_end))
        labels = union_by_name(updates).withColumn("status", self._status(log_end))
        run_in_parallel(
            self.spark,
            [
                partial(self._purchases.upsert, purchases, batch_id),
                partial(
                    self._labels.upsert, labels, batch_id, log_end=log_end.isoformat()
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._labels.read()

    def _first_labels(self, requests: DataFrame, new_purchases: DataFrame) -> DataFrame:
        horizon_dates = _shift_dates(
            collect_distinct_dates(requests, CUTOFF), range(self._horizon_days + 1)
        )
        stored_purchases = self._purchases.read(
            horizon_dates, among=requests.select("customer_id")
        )
        purchases = union_by_name([stored_purchases, new_purchases])
        return with_next_purchase(
            requests, purchases, "first_purchase_ts", self._horizon_days
        )

    def _revised_labels(
        self, new_purchases: DataFrame, prev_log_end: datetime, log_end: datetime
    ) -> DataFrame:
        """Return updates for stored labels with an earlier purchase or a newly complete horizon."""
        horizon = self._horizon_days
        closing_ordinals = range(
            prev_log_end.toordinal() - horizon, log_end.toordinal() - horizon + 1
        )
        closing_dates = {
            d
            for d in self._labels.dates()
            if date.fromisoformat(d).toordinal() in closing_ordinals
        }
        affected_dates = _shift_dates(
            collect_distinct_dates(new_purchases, "invoice_ts"), range(-horizon, 1)
        )
        buyer_labels = self._labels.read(
            affected_dates - closing_dates, among=new_purchases.select("customer_id")
        )
        candidates = union_by_name([self._labels.read(closing_dates), buyer_labels])

        should_resolve = (col("status") == PENDING) & horizon_complete(log_end, horizon)
        earliest_ts = least("first_purchase_ts", "new_purchase_ts")
        return (
            with_next_purchase(candidates, new_purchases, "new_purchase_ts", horizon)
            .where(should_resolve | ~earliest_ts.eqNullSafe(col("first_purchase_ts")))
            .select(*_REQUEST_COLUMNS, earliest_ts.alias("first_purchase_ts"))
        )

    def _status(self, log_end: datetime) -> Column:
        return (
            when(isnotnull("first_purchase_ts"), "purchased")
            .when(horizon_complete(log_end, self._horizon_days), "not_purchased")
            .otherwise(PENDING)
        )


def _shift_dates(dates: Iterable[str], offsets: range) -> set[str]:
    """Shift each date by each day offset, dropping results outside the supported date range."""
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in dates
        for offset in offsets
    }
    return {
        str(date.fromordinal(n)) for n in ordinals if 1 <= n <= date.max.toordinal()
    }
