"""Point-in-time retrieval from the published feature views."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.model.matrix import feature_matrix
from cutline.operators.cutoffs import CUTOFF
from cutline.plans.scoring import latest_features
from cutline.queries.dataset import Dataset
from cutline.session import new_scratch_dir
from cutline.store.online import ServingTable, look_up, get_feature_vectors_as_of
from cutline.store.retrieval import Visibility
from cutline.store.tables import write_table
from cutline.store.views import FeatureView

RFM_TTL_DAYS = 30
PRODUCT_TTL_DAYS = 90
LOOKUP_TIME = datetime(2024, 3, 1)
SERVING_TIME = datetime(2024, 7, 18)


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest RFM snapshot at or before the request time."""
    data = Dataset(spark, data_dir)
    return _retrieve_view(data, data.rfm).drop("status", "created_timestamp")


def point_in_time_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest behaviour snapshot strictly before the request time."""
    data = Dataset(spark, data_dir)
    retrieved = _retrieve_view(data, data.behavior, Visibility.STRICT)
    return retrieved.drop("status", "created_timestamp")


def point_in_time_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its RFM snapshot with a 30-day TTL and include the match status."""
    data = Dataset(spark, data_dir)
    return _retrieve_view(data, replace(data.rfm, ttl_days=RFM_TTL_DAYS)).drop(
        "created_timestamp"
    )


def point_in_time_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest RFM values published by the request time."""
    data = Dataset(spark, data_dir)
    return _retrieve_view(data, data.rfm, Visibility.PUBLISHED).drop("status")


def retrieve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each request with all nine features from the two customer views."""
    data = Dataset(spark, data_dir)
    store = data.customer_store
    requests = data.table("entity_requests").drop("stock_code")
    retrieved = store.retrieve(requests, store.feature_refs, provenance=True)
    return write_table(
        _drop_extra_provenance(retrieved),
        new_scratch_dir(spark, "retrieval"),
        "features",
    )


def retrieve_multi_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve customer and product features per request, with a 90-day TTL on the product view."""
    data = Dataset(spark, data_dir)
    store = data.store_of(data.rfm, replace(data.products, ttl_days=PRODUCT_TTL_DAYS))
    refs = [
        "customer_rfm_features:frequency",
        "customer_rfm_features:monetary",
        "product_catalog_features:list_price",
        "product_catalog_features:units_in_stock",
    ]
    requests = data.table("entity_requests").drop("purchased")
    return _drop_extra_provenance(store.retrieve(requests, refs, provenance=True))


def point_in_time_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw invoice line to its product's list price and stock at the time of sale."""
    data = Dataset(spark, data_dir)
    store = data.store_of(data.products)
    raw_lines = data.table("invoice_lines")
    sales = raw_lines.select("line_id", "stock_code", col("invoice_ts").alias(CUTOFF))
    retrieved = _drop_extra_provenance(
        store.retrieve(sales, store.feature_refs, provenance=True)
    )
    return retrieved.withColumnsRenamed(
        {CUTOFF: "invoice_ts", "product_ts": "feature_ts"}
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's feature matrix for the customers in the latest RFM snapshot."""
    store = Dataset(spark, data_dir).customer_store
    return feature_matrix(
        latest_features(store), ["customer_id", CUTOFF], store.feature_names
    )


def online_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested customer's online feature vector as of 1 March 2024."""
    data = Dataset(spark, data_dir)
    vectors = _drop_extra_provenance(
        get_feature_vectors_as_of(data.customer_store, LOOKUP_TIME)
    )
    results = look_up(data.table("entity_requests").select("customer_id"), vectors)
    return results.select("customer_id", "is_found", *vectors.columns[1:])


def serving_table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's features in the stored serving table, with a 30-day RFM TTL."""
    data = Dataset(spark, data_dir)
    store = data.store_of(replace(data.rfm, ttl_days=RFM_TTL_DAYS), data.behavior)
    serving_table = ServingTable(store, new_scratch_dir(spark, "serving"))
    serving_table.refresh()
    requests = data.table("entity_requests").select("request_id", "customer_id")
    results = serving_table.look_up(requests, store.feature_refs, SERVING_TIME)
    return results.drop("rfm_created_ts", "behavior_created_ts")


def _retrieve_view(
    data: Dataset, view: FeatureView, visibility: Visibility = Visibility.AS_OF
) -> DataFrame:
    """Retrieve features from a single view, removing the view prefix from provenance columns."""
    store = data.store_of(view)
    requests = data.table("entity_requests").drop("stock_code")
    renames = {
        "status": "status",
        "ts": "feature_ts",
        "created_ts": "created_timestamp",
    }
    retrieved = store.retrieve(
        requests, store.feature_refs, visibility, provenance=True
    )
    return retrieved.withColumnsRenamed(
        {f"{view.alias}_{old}": new for old, new in renames.items()}
    )


def _drop_extra_provenance(df: DataFrame) -> DataFrame:
    """Drop all provenance columns except the snapshot timestamps."""
    return df.drop(
        *[name for name in df.columns if name.endswith(("_status", "_created_ts"))]
    )
