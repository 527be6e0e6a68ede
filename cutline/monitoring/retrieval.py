"""Feature retrieval monitoring: freshness, leakage, training-serving skew and predictive power."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from cutline.features.labels import LABEL
from cutline.functions.numbers import nan_to_null, null_to_zero, integer_divide
from cutline.functions.time import (
    MICROS_PER_SECOND,
    fractional_days_between,
    micros_between,
    month_start,
)
from cutline.operators.cutoffs import CUTOFF
from cutline.operators.ranking import roc_auc
from cutline.operators.reshape import unpivot_columns
from cutline.session import staged
from cutline.store.feature_store import FeatureStore
from cutline.store.retrieval import Lookup, Visibility, match_snapshots
from cutline.store.views import FeatureView

STALE_AFTER_DAYS = 30


def measure_freshness(
    store: FeatureStore, entity_df: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Report snapshot match counts and snapshot age per view and month."""
    matched_df = match_snapshots(
        entity_df, {view.name: Lookup(view) for view in store.views}
    )
    snapshot_ages = _explode_views(
        store,
        lambda view: [
            fractional_days_between(col(view.name)[view.time_field], CUTOFF).alias(
                "age"
            )
        ],
    )
    return (
        matched_df.select(month_start(CUTOFF).alias("month_start"), snapshot_ages)
        .groupBy("view_name", "month_start")
        .agg(
            count("*").alias("n_requests"),
            count("age").alias("n_matched"),
            count_if(col("age") > stale_after_days).alias("n_stale"),
            avg("age").alias("avg_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def detect_feature_leakage(
    store: FeatureStore, entity_df: DataFrame, id_col: str = "request_id"
) -> DataFrame:
    """Find the rows and views where an as-of join fetches values published after the request.

    ``available_ts`` is the timestamp of the snapshot that was actually available at request time.
    """
    lookups = {
        f"{view.name}_{visibility.name}": Lookup(view, visibility)
        for view in store.views
        for visibility in (Visibility.AS_OF, Visibility.PUBLISHED)
    }

    def get_timestamp_columns(view: FeatureView) -> list[Column]:
        fetched = col(f"{view.name}_AS_OF")
        available = col(f"{view.name}_PUBLISHED")
        return [
            fetched[view.time_field].alias("feature_ts"),
            fetched[view.version_fields[-1]].alias("created_timestamp"),
            available[view.time_field].alias("available_ts"),
        ]

    lead_seconds = integer_divide(
        micros_between(CUTOFF, "created_timestamp"), MICROS_PER_SECOND
    )
    return (
        match_snapshots(entity_df, lookups)
        .select(id_col, CUTOFF, _explode_views(store, get_timestamp_columns))
        .where(col("created_timestamp") > col(CUTOFF))
        .withColumn("lead_seconds", lead_seconds)
        .select(
            id_col,
            "view_name",
            "feature_ts",
            "created_timestamp",
            "lead_seconds",
            "available_ts",
        )
    )


def measure_serving_skew(view: FeatureView, entity_df: DataFrame) -> DataFrame:
    """Measure how often nightly serving values differ from training data, per month and feature."""
    matched_df = match_snapshots(
        entity_df,
        {
            "offline": Lookup(view, Visibility.AS_OF, view.feature_names),
            "online": Lookup(view, Visibility.NIGHTLY, view.feature_names),
        },
    )

    def count_mismatches(feature: str) -> Column:
        offline, online = (
            when(~isnan(col(source)[feature]), col(source)[feature])
            for source in ("offline", "online")
        )
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("n_requests"),
            count_if(isnull(offline) != isnull(online)).alias("n_one_missing"),
            count_if(offline != online).alias("n_different"),
        )

    return (
        matched_df.groupBy(month_start(CUTOFF).alias("month_start"))
        .agg(array(*map(count_mismatches, view.feature_names)).alias("features"))
        .select("month_start", inline("features"))
        .withColumn("skew_rate", expr("(n_one_missing + n_different) / n_requests"))
    )


def measure_signal(store: FeatureStore, labelled_df: DataFrame) -> DataFrame:
    """Compute each feature's mean for buyers and non-buyers, and its univariate ROC AUC.

    An AUC near 0.5 indicates an uninformative feature; an AUC near 0 or 1 indicates label leakage.
    """
    features = store.feature_names
    features_df = staged(
        store.retrieve(labelled_df, store.feature_refs).select(LABEL, *features),
        "signal",
    )

    def summarize(feature: str) -> Column:
        value = nan_to_null(feature)
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("n_rows"),
            count_if(isnull(value)).alias("n_filled"),
            avg(when(col(LABEL) == 1, null_to_zero(value))).alias("mean_buyers"),
            avg(when(col(LABEL) == 0, null_to_zero(value))).alias("mean_others"),
        )

    means_df = features_df.agg(array(*map(summarize, features)).alias("all")).select(
        inline("all")
    )
    values_df = unpivot_columns(features_df, [LABEL], features).fillna(0, ["value"])
    auc_df = roc_auc(values_df, ["feature"], "value", LABEL).select(
        "feature", "roc_auc"
    )
    return means_df.join(auc_df, "feature", "left")


def _explode_views(
    store: FeatureStore, columns_fn: Callable[[FeatureView], list[Column]]
) -> Column:
    """Explode each row into one row per view, with ``view_name`` and ``columns_fn(view)``."""
    structs = [
        struct(lit(view.name).alias("view_name"), *columns_fn(view))
        for view in store.views
    ]
    return inline(array(*structs))
