"""Entity and feature view definitions for the retail dataset.

This is the single source of truth for feature names, types and bounds. Storage schemas,
validation, retrieval and model input order are all derived from it.
"""

from cutline.config import ROLLING_DAYS, WindowConfig
from cutline.store.views import Entity, Feature, FeatureView

CUSTOMER = Entity("customer", "customer_id", "Int64")
PRODUCT = Entity("product", "stock_code", "String")


def build_rfm_view(window_days: int = WindowConfig.window_days) -> FeatureView:
    """Build the recency, frequency, monetary and tenure view. Recency is bounded by the window."""
    return FeatureView(
        "customer_rfm_features",
        "rfm",
        (CUSTOMER,),
        (
            Feature(
                "recency_days",
                "Int64",
                at_least=0,
                at_most=window_days,
                merged_by="min",
            ),
            Feature("frequency", "Int64", at_least=0, merged_by="sum"),
            Feature("monetary", "Float64", merged_by="sum"),
            Feature("tenure_days", "Int64", at_least=0),
        ),
    )


def build_window_rfm_view(window_days: int = WindowConfig.window_days) -> FeatureView:
    """Build a streaming-friendly view of the RFM features that only need data within the window."""
    window_features = tuple(
        f for f in build_rfm_view(window_days).features if f.name != "tenure_days"
    )
    return FeatureView(
        "customer_window_features", "window", (CUSTOMER,), window_features
    )


RFM = build_rfm_view()

BEHAVIOR = FeatureView(
    "customer_behavior_features",
    "behavior",
    (CUSTOMER,),
    (
        Feature("avg_order_value", "Float64"),
        Feature("avg_basket_size", "Float64"),
        Feature("n_unique_products", "Int64", at_least=0),
        Feature("return_rate", "Float64", at_least=0, below=1),
        Feature("avg_days_between_purchases", "Float64", at_least=0),
    ),
)

BROWSING = FeatureView(
    "customer_browsing_features",
    "browsing",
    (CUSTOMER,),
    (
        Feature("n_events", "Int64", at_least=0),
        Feature("decayed_events", "Float64", at_least=0),
    ),
)

RECENT_BROWSING_FEATURES = (
    Feature("n_events_30d", "Int64", at_least=0),
    Feature("days_since_event", "Int64", at_least=0),
)

PRODUCT_CATALOG = FeatureView(
    "product_catalog_features",
    "product",
    (PRODUCT,),
    (
        Feature("list_price", "Float64", at_least=0),
        Feature("units_in_stock", "Int64", at_least=0),
    ),
)

PRODUCT_SALES = FeatureView(
    "product_sales_features",
    "sales",
    (PRODUCT,),
    tuple(
        feature
        for window_days in ROLLING_DAYS
        for feature in (
            Feature(f"n_orders_{window_days}d", "Int64", at_least=0),
            Feature(f"units_{window_days}d", "Int64"),
            Feature(f"avg_price_{window_days}d", "Float64"),
        )
    ),
)

PRODUCT_INTERACTIONS = FeatureView(
    "product_interaction_features",
    "interaction",
    (PRODUCT,),
    tuple(
        Feature(name, "Int64", at_least=0, merged_by="sum")
        for name in ("n_events", "n_views", "n_carts")
    ),
)
