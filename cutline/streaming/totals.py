"""Lifetime aggregates per customer. Late rows are never dropped.

Both jobs aggregate each batch to one row per customer and upsert it with an order-independent
merge. Spark's state store is only used to deduplicate invoices or events.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from cutline.features.interactions import (
    BROWSING_HALF_LIFE_DAYS,
    activity_scores,
    merge_activity_scores,
)
from cutline.functions.numbers import total
from cutline.operators.cleaning import (
    filter_customer_events,
    prepare_lines,
    is_cancellation,
    filter_purchases,
)
from cutline.operators.reshape import union_by_name
from cutline.session import cached
from cutline.sources.schemas import DOUBLE, LONG, TIME, schema_of
from cutline.store.keyed import KeyedTable
from cutline.streaming.job import StreamJob
from cutline.streaming.state import deduplicate_stream

TOTALS = schema_of(
    customer_id=LONG,
    first_purchase_ts=TIME,
    last_purchase_ts=TIME,
    n_orders=LONG,
    n_cancelled=LONG,
    monetary=DOUBLE,
)
ACTIVITY = schema_of(
    customer_id=LONG,
    last_event_ts=TIME,
    n_events=LONG,
    decayed_events=DOUBLE,
    decayed_dwell=DOUBLE,
)


class CustomerTotals(StreamJob):
    """Maintain each customer's first and last purchase, order and cancellation counts, and spend.

    State is keyed by customer and invoice rather than holding a set of invoices per customer,
    which avoids state skew from high-volume customers such as resellers.
    """

    output_mode = "update"

    def __init__(self, raw_lines: DataFrame, job_dir: str) -> None:
        lines = prepare_lines(raw_lines)
        purchases = filter_purchases(lines).select(
            "customer_id",
            col("invoice_ts").alias("first_purchase_ts"),
            col("invoice_ts").alias("last_purchase_ts"),
            col("revenue").alias("monetary"),
        )
        invoiced_lines = lines.where(isnotnull("invoice_no"))
        new_invoices = deduplicate_stream(
            invoiced_lines, ["customer_id", "invoice_no"]
        ).select(
            "customer_id",
            (~is_cancellation()).cast("long").alias("n_orders"),
            is_cancellation().cast("long").alias("n_cancelled"),
        )
        super().__init__(union_by_name([purchases, new_invoices]), job_dir)
        self._table = KeyedTable(
            self.spark,
            f"{job_dir}/totals",
            TOTALS,
            ["customer_id"],
            combine=_merge_totals,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_merge_totals(batch)) as updates:
            self._table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class DecayedActivity(StreamJob):
    """Maintain each customer's time-decayed browsing score as of their latest event."""

    output_mode = "update"

    def __init__(
        self,
        telemetry: DataFrame,
        job_dir: str,
        half_life_days: float = BROWSING_HALF_LIFE_DAYS,
    ) -> None:
        dedup_keys = "event_id", "customer_id", "event_ts", "dwell_seconds"
        super().__init__(
            deduplicate_stream(filter_customer_events(telemetry), dedup_keys), job_dir
        )
        self._half_life_days = half_life_days
        merge_scores = partial(merge_activity_scores, half_life_days=half_life_days)
        self._table = KeyedTable(
            self.spark,
            f"{job_dir}/activity",
            ACTIVITY,
            ["customer_id"],
            combine=merge_scores,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(activity_scores(batch, self._half_life_days)) as updates:
            self._table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.min("first_purchase_ts").alias("first_purchase_ts"),
        F.max("last_purchase_ts").alias("last_purchase_ts"),
        *[total(name).alias(name) for name in ("n_orders", "n_cancelled", "monetary")],
    )
