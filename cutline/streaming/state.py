"""Stateful deduplication across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct value of ``keys`` once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. Requires update output mode. State is committed as the batch
    is read, so the sink must read each batch exactly once, even a replayed batch that it skips.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    timestamped_keys = stream.select(*keys, current_timestamp().alias("_batch_time"))
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_keys.groupBy(*keys)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .select(*keys)
    )
