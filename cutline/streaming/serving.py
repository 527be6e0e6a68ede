"""Streaming jobs for online store upserts, feature serving and request scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull

from cutline.features.on_demand import is_valid_request
from cutline.model.classifier import PurchaseModel
from cutline.model.matrix import PREDICTED, PROBABILITY
from cutline.model.tree_table import TreeTable
from cutline.operators.asof import get_latest_rows
from cutline.sources.parquet import empty_table
from cutline.sources.schemas import BOOLEAN, DOUBLE, LONG, schema_of
from cutline.store.feature_store import FeatureStore
from cutline.store.keyed import KeyedTable
from cutline.store.retrieval import Visibility
from cutline.store.views import FeatureView
from cutline.streaming.job import StreamJob


class OnlineUpsert(StreamJob):
    """Upsert the latest snapshot for each entity of ``view`` into the ``serving`` table.

    Rows are ordered by their timestamps, so a late-arriving snapshot never overwrites a newer one.
    """

    def __init__(self, snapshots: DataFrame, job_dir: str, view: FeatureView) -> None:
        super().__init__(view.conform(snapshots), job_dir)
        self._view = view
        self._table = KeyedTable(
            self.spark,
            f"{job_dir}/serving",
            view.schema,
            view.keys,
            combine=self._newest,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._newest(batch), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self._view.keys, self._view.version_fields)


class FeatureServing(StreamJob):
    """Retrieve the features published as of each request's timestamp, and log them to ``served``.

    The views are reloaded for every batch, so newly published rows are picked up without a restart.
    """

    def __init__(self, requests: DataFrame, job_dir: str, store: FeatureStore) -> None:
        super().__init__(requests, job_dir)
        self._store = store
        empty_requests = empty_table(self.spark, requests.schema)
        self._schema = self._answer(empty_requests, split_hot_keys=False).schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.append(batch_id, served=self._answer(batch, brief=True))

    def result(self) -> DataFrame:
        return self.appended("served", self._schema)

    def _answer(self, requests: DataFrame, **plan_options: bool) -> DataFrame:
        store = self._store
        visibility = Visibility.PUBLISHED
        return store.retrieve(
            requests, store.feature_refs, visibility, provenance=True, **plan_options
        )


class RequestScoring(StreamJob):
    """Score requests into ``predictions``, using the same feature retrieval as training.

    Features default to zero for unknown customers. Requests missing a customer id or timestamp
    go to ``quarantine``.
    """

    def __init__(
        self,
        requests: DataFrame,
        job_dir: str,
        store: FeatureStore,
        model: PurchaseModel | TreeTable,
    ) -> None:
        super().__init__(requests, job_dir)
        self._store = store
        self._model = model
        self._schema = schema_of(
            **{field.name: field.dataType for field in requests.schema},
            **{"has_features": BOOLEAN, PROBABILITY: DOUBLE, PREDICTED: LONG},
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        store = self._store
        requests = batch.where(is_valid_request())
        features = store.retrieve(
            requests, store.feature_refs, provenance=True, brief=True
        )
        has_features = isnotnull(
            coalesce(*[f"{view.alias}_ts" for view in store.views])
        )
        scored = self._model.score(features).withColumn("has_features", has_features)
        self.append(
            batch_id,
            predictions=scored.select(*self._schema.names),
            quarantine=batch.where(~is_valid_request()),
        )

    def result(self) -> DataFrame:
        return self.appended("predictions", self._schema)
