"""Invoice log monitoring: data quality, cutoff coverage and the impact of late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    when,
)

from cutline.config import WindowConfig
from cutline.functions.numbers import null_to_zero, total
from cutline.functions.time import (
    calendar_date,
    days,
    timestamp_ntz_lit,
    month_start,
    whole_days_between,
)
from cutline.operators.cleaning import (
    filter_with_customer,
    is_cancellation,
    line_revenue,
    filter_purchases,
)
from cutline.operators.cutoffs import (
    CUTOFF,
    FIRST_SEEN,
    CalendarCutoffs,
    Cutoffs,
    WindowBounds,
    RollingCutoffs,
)
from cutline.operators.reshape import union_by_name
from cutline.operators.running import RunningAggregate, compute_running_aggregates
from cutline.operators.slices import Slices
from cutline.session import broadcast_if_small

LATE_AFTER_DAYS = 2
LINE_CONTENT_COLUMNS = (
    "customer_id",
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_ts",
    "unit_price",
)


def audit_loads(raw_df: DataFrame) -> DataFrame:
    """Count the lines dropped by cleaning or retained with quality issues, per load month.

    Every occurrence of a line's content after the first is a duplicate, so the duplicate count
    is derived from the number of first occurrences.
    """
    month = month_start("loaded_ts").alias("month_start")
    has_customer = isnotnull("customer_id")
    quality_checks = {
        "n_no_time": isnull("invoice_ts"),
        "n_no_invoice": isnull("invoice_no"),
        "n_no_revenue": isnull(line_revenue()),
        "n_cancellations": is_cancellation(),
        "n_late": col("loaded_ts") - col("invoice_ts") > days(LATE_AFTER_DAYS),
    }
    counts_df = raw_df.groupBy(month).agg(
        count("*").alias("n_lines"),
        count_if(~has_customer).alias("n_unattributed"),
        *[
            count_if(has_customer & check).alias(name)
            for name, check in quality_checks.items()
        ],
    )
    distinct_counts_df = (
        filter_with_customer(raw_df)
        .groupBy(*LINE_CONTENT_COLUMNS)
        .agg(min_by("loaded_ts", "line_id").alias("loaded_ts"))
        .groupBy(month)
        .agg(count("*").alias("n_original"))
    )
    n_duplicates = col("n_lines") - col("n_unattributed") - null_to_zero("n_original")
    joined_df = counts_df.join(distinct_counts_df, "month_start", "left")
    return joined_df.select(*counts_df.columns, n_duplicates.alias("n_repeated"))


def cutoff_coverage(
    lines_df: DataFrame,
    cutoffs: CalendarCutoffs,
    horizon_days: int = WindowConfig.horizon_days,
) -> DataFrame:
    """Count each cutoff's window lines and its purchases in the window, history and label horizon.

    Counts are derived from cumulative counts at the window boundaries. To avoid replicating lines
    per cutoff, they are aggregated into daily buckets, split only where a window starts or ends.
    """
    boundary_times = array("window_start", CUTOFF, col(CUTOFF) + days(horizon_days))
    boundaries = map_from_arrays(lit(["start", "cutoff", "end"]), boundary_times)
    boundaries_df = cutoffs.windows.select(
        *cutoffs.keys, explode(boundaries).alias("edge", "time")
    )
    daily_boundaries_df = boundaries_df.groupBy(calendar_date("time").alias("day")).agg(
        collect_set("time").alias("edges")
    )
    last_boundary = array_max(
        F.filter("edges", lambda boundary: boundary <= col("invoice_ts"))
    )
    bucket_start = coalesce(last_boundary, col("day").cast("timestamp_ntz"))
    buckets_df = (
        lines_df.withColumn("day", calendar_date("invoice_ts"))
        .join(broadcast_if_small(daily_boundaries_df), "day", "left")
        .groupBy("is_cancellation", bucket_start.alias("time"))
        .agg(count("*").alias("earlier"), lit(True).alias("is_piece"))
    )
    lookups_df = boundaries_df.withColumn(
        "is_cancellation", explode(lit([False, True]))
    )
    cumulative_df = compute_running_aggregates(
        union_by_name([lookups_df.withColumn("is_piece", lit(False)), buckets_df]),
        Slices(["is_cancellation"], ["time", "is_piece"]),
        {"earlier": RunningAggregate("sum")},
    ).where(~col("is_piece"))

    def count_before(boundary: str, condition: Column) -> Column:
        return total(when((col("edge") == boundary) & condition, col("earlier")))

    all_lines = lit(True)
    is_purchase = ~col("is_cancellation")
    return cumulative_df.groupBy("cutoff_id", col(CUTOFF).alias("cutoff_ts")).agg(
        (count_before("cutoff", all_lines) - count_before("start", all_lines)).alias(
            "n_window_lines"
        ),
        (
            count_before("cutoff", is_purchase) - count_before("start", is_purchase)
        ).alias("n_window_purchases"),
        count_before("cutoff", is_purchase).alias("n_history_purchases"),
        (count_before("end", is_purchase) - count_before("cutoff", is_purchase)).alias(
            "n_label_purchases"
        ),
    )


def population_flow(
    lines_df: DataFrame,
    cutoffs: RollingCutoffs,
    horizon_days: int = WindowConfig.horizon_days,
) -> DataFrame:
    """Count active, new, lapsed and cancellation-only customers and future buyers per cutoff."""
    step_days = cutoffs.step_days
    is_cancelled = col("is_cancellation")
    named_bounds = {
        "active": WindowBounds(where=~is_cancelled),
        "was_active": WindowBounds(
            cutoffs.window_days + step_days, -step_days, ~is_cancelled
        ),
        "cancels": WindowBounds(where=is_cancelled),
        "will_buy": WindowBounds(0, horizon_days, ~is_cancelled),
    }
    activity_df = cutoffs.occurrences(
        lines_df, "invoice_ts", ["customer_id"], named_bounds
    )
    is_inactive = col("active") == 0
    has_previous = col(CUTOFF) > timestamp_ntz_lit(cutoffs.first)
    counts_df = activity_df.groupBy(CUTOFF).agg(
        F.sum("active").alias("n_active"),
        F.sum(when(is_inactive & has_previous, col("was_active"))).alias("n_lapsed"),
        F.sum(when(is_inactive, col("cancels"))).alias("n_cancel_only"),
        F.sum("will_buy").alias("n_future_buyers"),
    )
    first_purchases_df = (
        filter_purchases(lines_df)
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("invoice_ts"))
    )
    new_counts_df = (
        cutoffs.assign(first_purchases_df, "invoice_ts")
        .groupBy(CUTOFF)
        .agg(count("*").alias("n_new"))
    )
    metric_cols = ("n_active", "n_new", "n_lapsed", "n_cancel_only", "n_future_buyers")
    combined_df = union_by_name(
        [cutoffs.to_frame(lines_df.sparkSession), counts_df, new_counts_df]
    )
    return combined_df.groupBy(CUTOFF).agg(
        *[total(name).alias(name) for name in metric_cols]
    )


def measure_late_arrival_impact(lines_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the snapshots whose window contains a purchase loaded at or after the cutoff.

    The ``_then`` columns hold the values a run at the cutoff computed. The ``_now`` columns hold
    the corrected values, one per column of the RFM view. ``known_since`` is the latest load time
    of the contributing lines. A customer whose purchases all arrived late had no snapshot, so the
    change is an insert.
    """
    keys = ["customer_id", *cutoffs.keys]
    is_on_time = col("loaded_ts") < col(CUTOFF)
    invoices_df = (
        cutoffs.assign(filter_purchases(lines_df), "invoice_ts")
        .groupBy(*keys, "invoice_no")
        .agg(
            count_if(~is_on_time).alias("n_late"),
            bool_or(is_on_time).alias("was_known"),
            F.sum(when(is_on_time, col("revenue"))).alias("revenue_then"),
            F.sum("revenue").alias("revenue_now"),
            F.max("invoice_ts").alias("last_purchase"),
            F.max("loaded_ts").alias("loaded_ts"),
        )
    )
    snapshot_existed = bool_or("was_known")
    n_known_orders = count_if(col("was_known") & isnotnull("invoice_no"))
    comparison_df = invoices_df.groupBy(*keys).agg(
        when(snapshot_existed, "update").otherwise("insert").alias("change_kind"),
        F.sum("n_late").alias("n_late_lines"),
        when(snapshot_existed, n_known_orders).alias("frequency_then"),
        count("invoice_no").alias("frequency_now"),
        when(snapshot_existed, total("revenue_then")).alias("monetary_then"),
        total("revenue_now").alias("monetary_now"),
        whole_days_between(F.max("last_purchase"), CUTOFF).alias("recency_days_now"),
        F.max("loaded_ts").alias("known_since"),
    )
    affected_df = comparison_df.where(col("n_late_lines") > 0)
    enriched_df = cutoffs.with_first_seen(
        affected_df, filter_purchases(lines_df), "invoice_ts", ["customer_id"]
    )
    return enriched_df.withColumn(
        "tenure_days_now", whole_days_between(FIRST_SEEN, CUTOFF)
    ).drop(FIRST_SEEN)
