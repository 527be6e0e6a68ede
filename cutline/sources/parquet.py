"""Batch and streaming Parquet readers with schema validation."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cutline.sources.schemas import conform, require_columns

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns, failing on a missing column or type mismatch."""
    return conform(read_parquet_all_columns(spark, path, schema), schema, path)


def read_parquet_all_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read and validate like ``read_parquet``, but keep any extra columns.

    The schema is inferred and then validated, because with an explicit read schema Spark would
    fill missing columns with nulls. A directory with no files is read as an empty table.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_table(spark, schema)
    require_columns(df, schema, path)
    return df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream, oldest file first.

    Micro-batches are limited to ``files_per_batch`` files if set, otherwise sized by core count.
    """
    read_parquet(spark, path, schema)
    # The default maxFileAge would silently skip files copied in with a week-old modification time.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
