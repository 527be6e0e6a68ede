"""Read the shop's tables from one directory using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cutline.operators.cleaning import filter_customer_events, prepare_lines
from cutline.operators.cutoffs import CalendarCutoffs, RollingCutoffs
from cutline.sources import schemas
from cutline.sources.parquet import read_parquet, stream_parquet
from cutline.store.definitions import BEHAVIOR, PRODUCT_CATALOG, RFM
from cutline.store.feature_store import FeatureStore
from cutline.store.views import FeatureView

SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "workbooks": schemas.WORKBOOKS,
    "invoice_feed": schemas.INVOICE_FEED,
    "telemetry": schemas.TELEMETRY,
    "entity_requests": schemas.ENTITY_REQUESTS,
    "score_log": schemas.SCORE_LOG,
    "cutoff_calendar": schemas.CUTOFF_CALENDAR,
    "tree_nodes": schemas.TREE_NODES,
}


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a raw table as a batch DataFrame."""
        return read_parquet(self.spark, self.path(table_name), SCHEMAS[table_name])

    def stream(self, table_name: str) -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(table_name), SCHEMAS[table_name])

    @property
    def log_path(self) -> str:
        """The path of the invoice log."""
        return self.path("invoice_lines")

    def lines(self) -> DataFrame:
        """Return the cleaned invoice lines that have a timestamp."""
        return prepare_lines(self.table("invoice_lines"))

    def lines_and_grid(self) -> tuple[DataFrame, RollingCutoffs]:
        """Return the cleaned invoice lines and the rolling cutoffs within their time range."""
        lines = self.lines()
        return lines, RollingCutoffs.of_log(lines)

    def calendar(self) -> CalendarCutoffs:
        """Return the user-defined cutoffs from the calendar table."""
        return CalendarCutoffs(self.table("cutoff_calendar"))

    def events(self) -> DataFrame:
        """Return the browsing events that have a customer ID and a timestamp."""
        return filter_customer_events(self.table("telemetry"))

    @property
    def rfm(self) -> FeatureView:
        """The published RFM view."""
        return RFM.published_at(self.path("rfm_snapshots"))

    @property
    def behavior(self) -> FeatureView:
        """The published behaviour view."""
        return BEHAVIOR.published_at(self.path("behavior_snapshots"))

    @property
    def products(self) -> FeatureView:
        """The published product view."""
        return PRODUCT_CATALOG.published_at(self.path("product_snapshots"))

    @property
    def customer_store(self) -> FeatureStore:
        """A feature store with the published RFM and behaviour views."""
        return self.store_of(self.rfm, self.behavior)

    def store_of(self, *views: FeatureView) -> FeatureStore:
        """Build a feature store with only the given views."""
        return FeatureStore(self.spark, views)
