"""Feature view monitoring: validation, summary statistics, percentiles and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    zip_with,
)

from cutline.functions.numbers import finite_or_null, nan_to_null, integer_divide
from cutline.functions.time import timestamp_ntz_lit
from cutline.operators.cutoffs import CUTOFF, time_span
from cutline.operators.ranking import values_at_ranks
from cutline.operators.reshape import unpivot_columns, union_by_name
from cutline.store.feature_store import FeatureStore
from cutline.store.views import FeatureView

PERCENTS = (1, 20, 40, 50, 60, 80, 99)
PERCENTILE_ACCURACY = 1000
DRIFT_BINS = 10
DRIFT_SMOOTHING = 0.5


def validation_report(view: FeatureView, df: DataFrame) -> DataFrame:
    """Count the rows, distinct keys, missing values and invalid values for each feature."""
    feature_stats = [
        struct(
            lit(view.name).alias("view_name"),
            lit(feature.name).alias("feature"),
            lit(feature.dtype).alias("dtype"),
            count("*").alias("n_rows"),
            count_distinct(*view.keys, view.time_field).alias("n_keys"),
            count_if(feature.is_missing()).alias("n_missing"),
            count_if(feature.is_invalid()).alias("n_invalid"),
        )
        for feature in view.features
    ]
    return df.agg(array(*feature_stats).alias("report")).select(inline("report"))


def invalid_rows(view: FeatureView, df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, listing the failed features in ``invalid_features``."""
    invalid_names = [
        when(feature.is_invalid(), feature.name) for feature in view.features
    ]
    invalid_df = df.where(isnotnull(coalesce(*invalid_names)))
    return invalid_df.withColumn(
        "invalid_features", array_compact(array(*invalid_names))
    )


def profile_features(store: FeatureStore) -> DataFrame:
    """Compute row and missing counts, mean, stddev, min and max per feature and snapshot time."""
    return (
        _finite_values(store)
        .groupBy("feature", CUTOFF)
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_missing"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def estimate_percentiles(
    store: FeatureStore, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles per feature and snapshot time.

    Each estimate is a stored value with a relative rank error of at most 0.1%.
    """
    approx_values = percentile_approx(
        "value", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<long>"), "values"
    )
    return (
        _finite_values(store)
        .where(isnotnull("value"))
        .groupBy("feature", CUTOFF)
        .agg(count("*").alias("n_values"), approx_values.alias("values"))
        .select(
            "feature",
            CUTOFF,
            "n_values",
            explode(percentile_map).alias("pct", "approx_value"),
        )
        .select("feature", CUTOFF, "pct", "n_values", "approx_value")
    )


def measure_drift(store: FeatureStore) -> DataFrame:
    """Compute each feature's population stability index (PSI) against its view's first snapshot.

    The bins are the deciles of that baseline snapshot, plus one for missing values. The nine bin
    edges per feature are collected to the driver so that rows can be binned without a shuffle.
    """
    snapshots, baseline_dfs = {}, []
    for view in store.views:
        baseline_ts = timestamp_ntz_lit(
            time_span(view.read(store.spark), view.time_field).first
        )
        snapshots[view] = _read_snapshots(store, view).withColumn(
            "is_baseline", col(CUTOFF) == baseline_ts
        )
        baseline_dfs.append(
            unpivot_columns(
                snapshots[view].where("is_baseline"), [], view.feature_names
            )
        )
    values_df = union_by_name(baseline_dfs).withColumn("value", nan_to_null("value"))
    bin_edges = dict(
        values_at_ranks(
            values_df, ["feature"], "value", _decile_ranks, "edges"
        ).collect()
    )

    binned_dfs = []
    for view, df in snapshots.items():
        bins = {
            name: _bin_index(name, bin_edges.get(name, []))
            for name in view.feature_names
        }
        binned_dfs.append(
            unpivot_columns(df.withColumns(bins), [CUTOFF, "is_baseline"], list(bins))
        )
    return _compute_psi(union_by_name(binned_dfs))


def _compute_psi(binned_df: DataFrame) -> DataFrame:
    """Compute each later snapshot's PSI against the baseline, using smoothed bin proportions."""
    smoothed_total = count("*") + DRIFT_SMOOTHING * (DRIFT_BINS + 1)
    proportions = [
        (count_if(col("value") == bin_index) + DRIFT_SMOOTHING) / smoothed_total
        for bin_index in range(DRIFT_BINS + 1)
    ]
    histograms_df = binned_df.groupBy("feature", CUTOFF, "is_baseline").agg(
        count("*").alias("n_rows"), array(*proportions).alias("shares")
    )
    baseline_df = histograms_df.where("is_baseline").select(
        "feature", col("shares").alias("baseline")
    )
    terms = zip_with("shares", "baseline", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    comparison_df = histograms_df.where(~col("is_baseline")).join(
        baseline_df, "feature"
    )
    return comparison_df.select("feature", CUTOFF, "n_rows", psi.alias("psi"))


def _read_snapshots(store: FeatureStore, view: FeatureView) -> DataFrame:
    return view.read_current(store.spark).withColumnRenamed(view.time_field, CUTOFF)


def _finite_values(store: FeatureStore) -> DataFrame:
    values_df = union_by_name(
        [
            unpivot_columns(_read_snapshots(store, view), [CUTOFF], view.feature_names)
            for view in store.views
        ]
    )
    return values_df.withColumn("value", finite_or_null("value"))


def _decile_ranks(n: Column) -> list[Column]:
    return [
        integer_divide(n * k + DRIFT_BINS - 1, DRIFT_BINS) for k in range(1, DRIFT_BINS)
    ]


def _bin_index(feature: str, bin_edges: Sequence[float]) -> Column:
    """Return the number of bin edges strictly below the value, or the last bin if it is missing."""
    value = col(feature).cast("double")
    bin_expr = when(isnull(nan_to_null(value)), DRIFT_BINS)
    for index, edge in enumerate(bin_edges):
        bin_expr = bin_expr.when(value <= edge, index)
    return bin_expr.otherwise(len(bin_edges))
