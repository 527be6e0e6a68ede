"""Registration jobs: validate stored views against their definitions, then publish the definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, isnull

from cutline.monitoring.views import invalid_rows, validation_report
from cutline.operators.reshape import union_by_name
from cutline.sources.foreign import read_external_parquet
from cutline.store import offline
from cutline.store.feature_store import FeatureStore
from cutline.store.tables import write_table, write_tables
from cutline.store.views import FeatureView

VALIDATION = "validation"
INVALID_ROWS = "invalid_rows"
UNKEYED_ROWS = "unkeyed_rows"


def apply_views(store: FeatureStore, store_dir: str) -> DataFrame:
    """Validate the views, register them in ``store_dir`` and return the per-feature report.

    A missing column or type mismatch fails the job before anything is written. Rows with invalid
    values are copied to ``invalid_rows/<view>``; the views themselves are not modified.
    """
    view_dfs = {view: view.read(store.spark) for view in store.views}
    report_df = union_by_name(
        [validation_report(view, df) for view, df in view_dfs.items()]
    )
    quarantine_tables = {
        f"{INVALID_ROWS}/{view.name}": invalid_rows(view, df)
        for view, df in view_dfs.items()
    }
    written_tables = write_tables(
        {VALIDATION: report_df, **quarantine_tables}, store_dir
    )
    store.register(store_dir)
    return written_tables[VALIDATION]


def import_view(
    spark: SparkSession, view: FeatureView, path: str, store_dir: str
) -> FeatureView:
    """Overwrite ``view`` with external Parquet data and return the stored view.

    Accepts timezone-aware and nanosecond timestamps, which regular view reads reject. Rows with a
    null key or timestamp are written to ``unkeyed_rows/<view>``. The import is idempotent.
    """
    df = read_external_parquet(spark, path, view.schema)
    key_cols = [*view.keys, view.time_field]
    has_null_key = array_contains(array(*map(isnull, key_cols)), True)
    write_table(df.where(has_null_key), store_dir, f"{UNKEYED_ROWS}/{view.name}")
    return offline.write_view(view, df.dropna(subset=key_cols), store_dir)
