"""Helpers for writing plain Parquet tables, stored by name under a job's output directory."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.files import list_names
from cutline.functions.time import calendar_date
from cutline.session import run_in_parallel

SNAPSHOT_DATE = "snapshot_date"


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple named tables in parallel using ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, write_tasks)))


def rebalance_by_snapshot_date(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the ``snapshot_date`` partition column and rebalance by it for writing.

    Rebalancing produces one file for a small partition and splits a large one across tasks.
    """
    dated_df = rows.withColumn(SNAPSHOT_DATE, calendar_date(time_col))
    return dated_df.hint("rebalance", col(SNAPSHOT_DATE))


def collect_distinct_dates(rows: DataFrame, time_col: str) -> set[str]:
    """Collect a column's distinct dates. Their low cardinality makes this safe for the driver."""
    dates_df = rows.select(calendar_date(time_col).alias("date")).dropna().distinct()
    return {date for (date,) in dates_df.select(col("date").cast("string")).collect()}


def is_in_dates(time_col: Column, dates: Collection[str]) -> Column:
    """Return whether a timestamp or date falls on one of ``dates``."""
    return calendar_date(time_col).cast("string").isin(sorted(dates))


def list_partition_dates(spark: SparkSession, path: str) -> list[str]:
    """List a table's ``snapshot_date`` partition values."""
    entries = [name.partition("=") for name in list_names(spark, path)]
    return [date for column, _, date in entries if column == SNAPSHOT_DATE]


def write_dates(
    rows: DataFrame,
    folder: str,
    name: str,
    time_col: str,
    *,
    keep_other_dates: bool = True,
) -> None:
    """Write ``rows`` to table ``name``, fully overwriting the affected date partitions."""
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    if keep_other_dates and any(
        entry.endswith(".parquet") for entry in list_names(spark, path)
    ):
        if not spark.read.parquet(path).isEmpty():
            # Spark would read only the new partitions and ignore the existing unpartitioned files.
            raise ValueError(
                f"{path} is not partitioned by date; write to another folder"
            )
        keep_other_dates = False
    (
        rebalance_by_snapshot_date(rows, time_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_dates else "static")
        .partitionBy(SNAPSHOT_DATE)
        .parquet(path)
    )
    if not list_partition_dates(spark, path):
        # Empty input creates no partitions, so write an empty file to preserve the schema.
        write_table(rows.limit(0), folder, name)
