"""Point-in-time aggregates over an entity's history before or after each request's timestamp.

Requests and history entries are unioned into one timeline per entity and evaluated with running
aggregates. Unlike a range join this never pairs rows, so it costs one shuffle of both inputs
regardless of how many requests and entries an entity has. For a small set of requests, such as a
micro-batch, the history is first filtered to the requested entities.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when
from pyspark.sql.types import IntegralType, StringType

from cutline.functions.time import epoch_micros
from cutline.operators.reshape import union_by_name
from cutline.operators.running import RunningAggregate, compute_running_aggregates
from cutline.operators.slices import Slices, count_rows_per_table, min_slice_rows
from cutline.session import MAX_BROADCAST_ROWS

TIMELINE_TS = "_at"
"""Name of the timeline timestamp column, in microseconds since the Unix epoch."""

SELECTIVE_RATIO = 20

_EXACT_TYPES = (IntegralType, StringType)
_IS_ENTRY = "_is_entry"
_SALT = "_salt"
_ORDER = (TIMELINE_TS, _IS_ENTRY)


def add_timeline_aggregates(
    df: DataFrame,
    entries_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    segments: Mapping[str, Column] | None = None,
    spread_like: DataFrame | None = None,
    split_hot_keys: bool = True,
) -> DataFrame:
    """Add running aggregates over ``entries_df`` to each row of ``df``.

    An aggregate covers entries strictly before the row's ``time_col``; a ``following`` one covers
    those at or after it. All rows of ``df`` are preserved, and a null key or timestamp yields nulls.

    Args:
        entries_df: history with ``keys``, ``TIMELINE_TS`` and the value columns.
        segments: expressions over ``TIMELINE_TS`` that aggregates reference through ``within``.
        spread_like: proxy with ``keys`` and ``TIMELINE_TS`` to detect hot keys if entries are costly.
        split_hot_keys: disable only if the number of rows per key is known to be bounded.
    """
    segments = dict(segments or {})
    requests_df = _tag_and_salt(
        df.withColumn(TIMELINE_TS, epoch_micros(time_col)), is_entry=False
    )
    entries_df = entries_df.where(
        reduce(Column.__and__, [isnotnull(name) for name in [*keys, TIMELINE_TS]])
    )

    slices = Slices(keys, _ORDER)
    if split_hot_keys:
        history_df = _tag_and_salt(
            entries_df if spread_like is None else spread_like, is_entry=True
        )
        n_requests, n_history = count_rows_per_table([requests_df, history_df])
        if _is_selective(df.sparkSession, n_requests, n_history):
            request_keys_df = broadcast(df.select(*keys).distinct())
            entries_df = entries_df.join(request_keys_df, list(keys), "semi")
            history_df = history_df.join(request_keys_df, list(keys), "semi")
        slices = Slices.plan(
            [requests_df, history_df], keys, _ORDER, _SALT, n_requests + n_history
        )
    if slices.borders and slices.borders.crowded:
        agg_exprs = [
            agg.aggregate(name).alias(name) for name, agg in aggregates.items()
        ]
        entries_df = entries_df.groupBy(*keys, TIMELINE_TS).agg(*agg_exprs)

    entries_df = _tag_and_salt(entries_df, is_entry=True).withColumns(segments)
    timeline_df = union_by_name([requests_df.withColumns(segments), entries_df])
    result_df = compute_running_aggregates(
        timeline_df, slices, aggregates, entries_df
    ).where(~col(_IS_ENTRY))
    # Null timestamps sort first, so mask their following aggregates, which would cover every entry.
    masked_cols = {
        name: when(isnotnull(TIMELINE_TS), col(name))
        for name, agg in aggregates.items()
        if agg.following
    }
    return result_df.withColumns(masked_cols).drop(*_ORDER, _SALT, *segments)


def _is_selective(spark: SparkSession, n_requests: int, n_history: int) -> bool:
    """Return whether to prefilter a large history with a broadcast semi join on the request keys."""
    is_large_history = n_history > SELECTIVE_RATIO * max(
        n_requests, min_slice_rows(spark)
    )
    return is_large_history and n_requests <= MAX_BROADCAST_ROWS


def _tag_and_salt(df: DataFrame, is_entry: bool) -> DataFrame:
    """Tag rows as entries or requests, and salt requests so that timestamp ties can span slices.

    The salt hashes only integer and string columns, so it is deterministic across task retries.
    """
    hash_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = lit(0) if is_entry else F.hash(*hash_cols)
    return df.withColumns({_IS_ENTRY: lit(is_entry), _SALT: salt})
