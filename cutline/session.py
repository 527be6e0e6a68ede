"""Spark session setup and helpers for caching and staging intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cutline.files import absolute_uri, write_bytes

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_PARALLEL_ACTIONS = 4
MAX_BROADCAST_ROWS = 200_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat their plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Without this a small cached table keeps all shuffle partitions, and each becomes a tiny file.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
_SETTINGS_LOCK = threading.Lock()
_SHIP_LIBRARY_LOCK = threading.Lock()
_ARCHIVE = "cutline.zip"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cutline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set, for a call that copies the config."""
    with _SETTINGS_LOCK, _temporary_conf_defaults(spark, settings):
        yield


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster must name its own, because
    files on one machine's disk are invisible to the others and are lost with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cutline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless ``cutline.zip`` was already submitted."""
    with _SHIP_LIBRARY_LOCK:
        if any(uri.endswith(f"/{_ARCHIVE}") for uri in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        uri = absolute_uri(spark, f"{new_scratch_dir(spark, 'library')}/{_ARCHIVE}")
        write_bytes(spark, uri, buffer.getvalue())
        spark.sparkContext.addPyFile(uri)


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory so lazy results don't recompute them."""
    path = new_scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_in_small_batches(rows: DataFrame, purpose: str) -> DataFrame:
    """Run ``staged`` with small Arrow batches, for plans that pass long strings to Python.

    Several copies of each Arrow batch are held in memory, all outside the executor's heap.
    """
    with _temporary_conf_defaults(rows.sparkSession, _SMALL_BATCHES):
        return staged(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly; otherwise concurrent actions would each compute the rows.
    """
    with default_settings(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join for a narrow table of up to ``max_rows`` rows, else a sort-merge join.

    Spark's own size estimate is far too high after an aggregate and too low after an explode.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows.hint("merge")
    return rows.sparkSession.createDataFrame(head, rows.schema).hint("broadcast")


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
