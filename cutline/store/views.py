"""Feature view definitions: entities, typed features, TTL and storage location."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnull
from pyspark.sql.types import StructType

from cutline.functions.numbers import nan_to_null
from cutline.functions.time import calendar_date, timestamp_ntz_lit
from cutline.operators.asof import get_latest_rows
from cutline.operators.cutoffs import ALL_TIME, CUTOFF, TimeSpan
from cutline.operators.entities import compute_per_entity
from cutline.sources.parquet import read_parquet_all_columns
from cutline.sources.schemas import DOUBLE, LONG, STRING, TIME, conform, schema_of
from cutline.store.keyed import KeyedTable
from cutline.store.tables import SNAPSHOT_DATE

SPARK_TYPES = {"Int64": LONG, "Float64": DOUBLE, "String": STRING}


@dataclass(frozen=True)
class Entity:
    """An entity type that features describe, and its join key."""

    name: str
    key: str
    dtype: str


@dataclass(frozen=True)
class Feature:
    """A numeric feature column and its valid range.

    ``merged_by`` names the aggregate function that merges partial results, if there is one.
    """

    name: str
    dtype: str
    at_least: float | None = None
    at_most: float | None = None
    below: float | None = None
    merged_by: Literal["min", "sum"] | None = None

    def is_missing(self) -> Column:
        """Whether the value is null or NaN."""
        return isnull(nan_to_null(self.name))

    def is_invalid(self) -> Column:
        """Whether the value is present, but infinite or out of bounds."""
        value = col(self.name)
        invalid = F.abs(value.cast("double")) == float("inf")
        if self.at_least is not None:
            invalid |= value < self.at_least
        if self.at_most is not None:
            invalid |= value > self.at_most
        if self.below is not None:
            invalid |= value >= self.below
        return ~self.is_missing() & invalid


@dataclass(frozen=True)
class FeatureView:
    """A table of feature snapshots, keyed by entity and timestamp.

    Attributes:
        alias: short name; retrieval returns the matched snapshot's timestamp as ``<alias>_ts``.
        ttl_days: snapshots older than this are excluded from retrieval; 0 disables expiry.
        time_field: the snapshot's event timestamp column.
        created_field: the publication timestamp column, for views that receive corrections.
        upserted: whether ``path`` is a ``KeyedTable`` maintained by a stream, not plain Parquet.
    """

    name: str
    alias: str
    entities: tuple[Entity, ...]
    features: tuple[Feature, ...]
    ttl_days: int = 0
    time_field: str = CUTOFF
    created_field: str | None = None
    path: str | None = None
    upserted: bool = False

    def __post_init__(self) -> None:
        columns = [*self.keys, *self.version_fields, *self.feature_names]
        if len(set(columns)) < len(columns):
            raise ValueError(f"view {self.name} declares a column twice")
        if unknown_types := {
            field.dtype for field in (*self.entities, *self.features)
        } - set(SPARK_TYPES):
            raise ValueError(
                f"view {self.name} declares unknown types: {sorted(unknown_types)}"
            )
        if self.ttl_days < 0:
            raise ValueError(f"view {self.name} has a negative time to live")

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> FeatureView:
        """Deserialize a view from its ``dataclasses.asdict`` form."""
        entities = tuple(Entity(**entity) for entity in record["entities"])
        features = tuple(Feature(**feature) for feature in record["features"])
        return cls(**{**record, "entities": entities, "features": features})

    @property
    def keys(self) -> tuple[str, ...]:
        """The entity join key columns."""
        return tuple(entity.key for entity in self.entities)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The feature columns in their declared order."""
        return tuple(feature.name for feature in self.features)

    @property
    def version_fields(self) -> tuple[str, ...]:
        """The ordering columns that determine an entity's latest row."""
        return (
            (self.time_field, self.created_field)
            if self.created_field
            else (self.time_field,)
        )

    @property
    def schema(self) -> StructType:
        """The storage schema: keys, snapshot timestamp, features and publication timestamp."""
        return schema_of(
            **{entity.key: SPARK_TYPES[entity.dtype] for entity in self.entities},
            **{self.time_field: TIME},
            **{feature.name: SPARK_TYPES[feature.dtype] for feature in self.features},
            **({self.created_field: TIME} if self.created_field else {}),
        )

    def stored_in(self, store_dir: str) -> FeatureView:
        """Return a copy backed by the Parquet table at ``<store_dir>/<name>``."""
        return replace(self, path=f"{store_dir}/{self.name}", upserted=False)

    def upserted_in(self, job_dir: str) -> FeatureView:
        """Return a copy backed by a table that a streaming job upserts into."""
        return replace(self.stored_in(job_dir), upserted=True)

    def published_at(
        self, path: str, created_field: str = "created_timestamp"
    ) -> FeatureView:
        """Return a copy backed by a publication log, where later rows supersede earlier ones."""
        return replace(self, path=path, created_field=created_field)

    def with_features(self, *features: Feature) -> FeatureView:
        """Return a copy with ``features`` appended."""
        return replace(self, features=(*self.features, *features))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the view's schema and select only the declared columns."""
        return conform(df, self.schema, f"view {self.name}")

    def keyed_table(self, spark: SparkSession) -> KeyedTable:
        """Return an ``upserted`` view's table, which merges rows if all features are mergeable."""
        keys = [*self.keys, self.time_field]

        def merge_features(df: DataFrame) -> DataFrame:
            agg_exprs = [
                call_function(f.merged_by, f.name).alias(f.name) for f in self.features
            ]
            return df.groupBy(*keys).agg(*agg_exprs)

        combine = (
            merge_features
            if all(feature.merged_by for feature in self.features)
            else None
        )
        return KeyedTable(
            spark, self.path, self.schema, keys, combine, dated_by=self.time_field
        )

    def read(self, spark: SparkSession, time_range: TimeSpan = ALL_TIME) -> DataFrame:
        """Read the stored rows, including superseded versions, and validate their schema.

        ``time_range`` filters by snapshot timestamp and prunes date partitions.
        """
        if self.path is None:
            raise ValueError(f"view {self.name} has no path")
        if self.upserted:
            df = self.keyed_table(spark).read()
        else:
            df = read_parquet_all_columns(spark, self.path, self.schema)
        if time_range != ALL_TIME:
            start = timestamp_ntz_lit(time_range.first)
            end = timestamp_ntz_lit(time_range.last)
            df = df.where(col(self.time_field).between(start, end))
            if SNAPSHOT_DATE in df.columns:
                df = df.where(
                    col(SNAPSHOT_DATE).between(*map(calendar_date, (start, end)))
                )
        return self.conform(df)

    def read_current(self, spark: SparkSession) -> DataFrame:
        """Read the latest published row for each entity and snapshot timestamp."""
        df = self.read(spark)
        if not self.created_field:
            return df
        keys = [*self.keys, self.time_field]
        order_by = [self.created_field]
        return compute_per_entity(
            df, keys, lambda subset_df: get_latest_rows(subset_df, keys, order_by)
        )
