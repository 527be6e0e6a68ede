"""Helpers for joining the corpus with tables that are usually, but not always, broadcastable."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from cutline.functions.numbers import null_to_zero, total
from cutline.llm.columns import unique_column_name
from cutline.session import SHUFFLE_PARTITIONS

MAX_BROADCAST_ROWS_SETTING = "spark.cutline.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000
_BYTES_PER_ROW = 64

ROWS_PER_SALT_SETTING = "spark.cutline.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 10_000


def _is_broadcastable(staged_df: DataFrame) -> bool:
    """Check whether a materialized table's weighted row count is within the broadcast limit.

    Each array element and every ``_BYTES_PER_ROW`` bytes of a string count as an extra row.
    """
    row_weight = lit(1)
    for name, dtype in staged_df.dtypes:
        if dtype.startswith("array"):
            row_weight += null_to_zero(array_size(name))
        elif dtype == "string":
            row_weight += null_to_zero(octet_length(name)) / _BYTES_PER_ROW
    limit = staged_df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
    return staged_df.agg(total(row_weight)).first()[0] <= int(
        limit or DEFAULT_MAX_BROADCAST_ROWS
    )


def with_join_hint(staged_df: DataFrame) -> DataFrame:
    """Measure a materialized table and hint a broadcast join if it is small, else a sort-merge join."""
    return staged_df.hint("broadcast" if _is_broadcastable(staged_df) else "merge")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Sort-merge join ``rows`` with a table that is unique on ``key``, salting the hot keys.

    Rows with a hot key are spread across tasks by a hash of their values, which keeps the salt
    deterministic on task retries. The matching ``table`` row is replicated for each salt. Keys
    outside the ``MAX_SALTED_KEYS`` most frequent have too small a share of the rows to cause skew.

    Args:
        counts: optional precomputed row ``count`` per ``key``. Affects only the query plan.
    """
    spark = rows.sparkSession
    rows_per_salt = int(
        spark.conf.get(ROWS_PER_SALT_SETTING, None) or DEFAULT_ROWS_PER_SALT
    )
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    n_salts = least(ceil(col("count") / rows_per_salt), lit(n_partitions))
    hot_keys = (
        (rows.groupBy(key).count() if counts is None else counts)
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(key, n_salts.alias("_salt"))
        .toArrow()
    )
    if not hot_keys.num_rows:
        return rows.join(table.hint("merge"), key, how)

    salts_per_key = broadcast(spark.createDataFrame(hot_keys))
    salt_count = coalesce("_salt", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted = rows.join(salts_per_key, key, "left").withColumn("_salt", row_salt)
    replicated = table.join(salts_per_key, key, "left").withColumn("_salt", all_salts)
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def look_up(
    rows: DataFrame,
    staged_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join on a possibly skewed ``key``, using a broadcast join if possible, else a salted join."""
    if _is_broadcastable(staged_df):
        return rows.join(broadcast(staged_df), key, how)
    return salted_join(rows, staged_df, key, how, counts)


def join_on_keys(
    rows: DataFrame,
    staged_df: DataFrame,
    keys: Mapping[str, Column],
    how: Literal["inner", "left", "semi", "anti"],
) -> DataFrame:
    """Join ``rows`` with a materialized table, matching its ``keys`` columns to expressions on ``rows``.

    The join is null-safe. The table's key columns are dropped, so their names cannot collide.
    """
    aliases = {key: unique_column_name(rows, f"_key_{key}") for key in keys}
    on = [expr.eqNullSafe(col(aliases[key])) for key, expr in keys.items()]
    return rows.join(
        with_join_hint(staged_df.withColumnsRenamed(aliases)), on, how
    ).drop(*aliases.values())
