"""Browsing telemetry features. Redelivered events are counted only once."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    least,
    lit,
    pmod,
    when,
)

from cutline.config import WindowConfig
from cutline.functions.numbers import nan_to_null, total
from cutline.functions.time import (
    MICROS_PER_DAY,
    calendar_date,
    decay_weight,
    epoch_micros,
    whole_days_between,
)
from cutline.operators.cleaning import deduplicate_events
from cutline.operators.cutoffs import CUTOFF, Cutoffs, RollingCutoffs, time_span
from cutline.operators.entities import compute_per_entity

BROWSING_HALF_LIFE_DAYS = 14
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"

_HALF_LIVES_PER_PERIOD = 64


def browsing_cutoffs(
    events: DataFrame, windows: WindowConfig = WindowConfig()
) -> RollingCutoffs:
    """Build cutoffs up to the end of the telemetry, since it needs no label horizon."""
    return RollingCutoffs.within(
        time_span(events, "event_ts"), replace(windows, horizon_days=0)
    )


def interaction_frequency(events: DataFrame, cutoffs: RollingCutoffs) -> DataFrame:
    """Compute frequency, active days and recency per customer, cutoff and event type."""
    typed_events = events.where(isnotnull("event_type"))
    deduped = deduplicate_events(typed_events, "customer_id", "event_ts", "event_type")
    return (
        cutoffs.assign(
            deduped.withColumn("event_date", calendar_date("event_ts")), "event_ts"
        )
        .groupBy("customer_id", CUTOFF, "event_type")
        .agg(
            count("*").alias("n_events"),
            (count("*") / cutoffs.window_days).alias("events_per_day"),
            count_distinct("event_date").alias("active_days"),
            whole_days_between(F.max("event_ts"), CUTOFF).alias("recency_days"),
        )
    )


def decayed_interactions(
    events: DataFrame, cutoffs: Cutoffs, half_life_days: float = BROWSING_HALF_LIFE_DAYS
) -> DataFrame:
    """Compute time-decayed event counts, cart additions and dwell time per customer and cutoff.

    Events are partitioned by customer once for both deduplication and aggregation, so they are
    not shuffled again after being exploded per cutoff.
    """
    compute_totals = partial(
        _decayed_totals, cutoffs=cutoffs, half_life_days=half_life_days
    )
    return compute_per_entity(events, ["customer_id"], compute_totals)


def _decayed_totals(
    events: DataFrame, cutoffs: Cutoffs, half_life_days: float
) -> DataFrame:
    deduped = deduplicate_events(
        events, "customer_id", "event_ts", "event_type", "dwell_seconds"
    )
    weight = col("weight")
    return (
        cutoffs.assign(deduped, "event_ts")
        .withColumn("weight", decay_weight("event_ts", CUTOFF, half_life_days))
        .groupBy("customer_id", *cutoffs.keys)
        .agg(
            count("*").alias("n_events"),
            F.sum(weight).alias("decayed_events"),
            total(when(col("event_type") == ADD_TO_CART, weight)).alias(
                "decayed_carts"
            ),
            total(nan_to_null(weight * col("dwell_seconds"))).alias("decayed_dwell"),
        )
    )


def product_interactions(events: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Count events, views and cart additions per product and cutoff, including anonymous ones."""
    product_events = events.where(isnotnull("stock_code"))
    deduped = deduplicate_events(product_events, "stock_code", "event_ts", "event_type")
    return (
        cutoffs.assign(deduped, "event_ts")
        .groupBy("stock_code", *cutoffs.keys)
        .agg(
            count("*").alias("n_events"),
            count_if(col("event_type") == PRODUCT_VIEW).alias("n_views"),
            count_if(col("event_type") == ADD_TO_CART).alias("n_carts"),
        )
    )


def activity_scores(
    events: DataFrame, half_life_days: float = BROWSING_HALF_LIFE_DAYS
) -> DataFrame:
    """Compute each customer's event count and dwell time, decayed to their latest event.

    ``events`` must already be deduplicated. The latest timestamp is unknown during aggregation,
    so weights grow from the start of a period short enough to avoid overflow and are normalized
    afterwards (forward decay; Cormode et al., 2009).
    """
    half_life = half_life_days * MICROS_PER_DAY
    period_offset = pmod("at", lit(int(_HALF_LIVES_PER_PERIOD * half_life)))
    weight = col("weight")
    period_scores = (
        events.withColumn("at", epoch_micros("event_ts"))
        .withColumn(
            "weight",
            F.pow(lit(2.0), period_offset / half_life - _HALF_LIVES_PER_PERIOD),
        )
        .groupBy("customer_id", col("at") - period_offset)
        .agg(
            F.max("event_ts").alias("last_event_ts"),
            count("*").alias("n_events"),
            (F.sum(weight) / F.max(weight)).alias("decayed_events"),
            (total(weight * nan_to_null("dwell_seconds")) / F.max(weight)).alias(
                "decayed_dwell"
            ),
        )
    )
    return merge_activity_scores(period_scores, half_life_days)


def merge_activity_scores(
    scores: DataFrame, half_life_days: float = BROWSING_HALF_LIFE_DAYS
) -> DataFrame:
    """Sum a small number of partial scores per customer, each decayed to the latest event."""
    latest_ts = F.max("last_event_ts").over(Window.partitionBy("customer_id"))
    factor = col("factor")
    n_events = F.sum("n_events")
    return (
        scores.withColumn(
            "factor", decay_weight("last_event_ts", latest_ts, half_life_days)
        )
        .groupBy("customer_id")
        .agg(
            F.max("last_event_ts").alias("last_event_ts"),
            n_events.alias("n_events"),
            # Cap at the event count, which simultaneous events could exceed through rounding error.
            least(F.sum(factor * col("decayed_events")), n_events).alias(
                "decayed_events"
            ),
            total(nan_to_null(factor * col("decayed_dwell"))).alias("decayed_dwell"),
        )
    )
