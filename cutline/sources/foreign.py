"""Reader for external Parquet files, which may have nanosecond or timezone-aware timestamps."""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import DataType, StructType, TimestampType

from cutline.files import read_parquet_schema
from cutline.functions.numbers import integer_divide
from cutline.functions.time import EPOCH, micros_interval, timestamp_ntz_lit
from cutline.operators.reshape import union_by_name
from cutline.sources.parquet import empty_table
from cutline.sources.schemas import conform, schema_of


def read_external_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the declared columns, normalizing timestamps to microsecond ``TIMESTAMP_NTZ``.

    Nanoseconds are rounded down, and timezone-aware timestamps are converted to UTC regardless
    of the session timezone. Any other mismatch with ``schema`` is an error. Every file's footer
    is inspected, since files in the same export may use different timestamp types.
    """
    files_by_schema = defaultdict(list)
    for file in spark.read.schema(schema).parquet(path).inputFiles():
        files_by_schema[read_parquet_schema(spark, file)].append(file)

    dfs = []
    for file_schema, files in files_by_schema.items():
        read_schema = schema_of(**{name: dtype for name, dtype, _ in file_schema})
        normalized_columns = {
            name: _to_timestamp_ntz(col(name), dtype, is_nanos)
            for name, dtype, is_nanos in file_schema
            if name in schema.names
        }
        df = spark.read.schema(read_schema).parquet(*map(unquote, files))
        dfs.append(conform(df.withColumns(normalized_columns), schema, files[0]))
    return union_by_name(dfs) if dfs else empty_table(spark, schema)


def _to_timestamp_ntz(column: Column, dtype: DataType, is_nanos: bool) -> Column:
    if is_nanos:
        micros = integer_divide(column, 1000) - (column % 1000 < 0).cast("long")
    elif dtype == TimestampType():
        micros = unix_micros(column)
    else:
        return column
    return timestamp_ntz_lit(EPOCH) + micros_interval(micros)
