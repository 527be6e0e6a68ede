"""DuckDB reference SQL for the queries in ``retrieval``."""

from cutline.queries.common_sql import (
    AS_OF,
    BEHAVIOR_COLUMNS,
    FILLED_FEATURES,
    LATEST_CUSTOMERS,
    PUBLISHED,
    RFM_COLUMNS,
    format_each,
    asof_join_sql,
    join_customer_views,
    select_latest,
)

_REQUEST = "r.request_id, r.customer_id, r.event_timestamp, r.purchased"
_RFM = format_each("a.{0}", RFM_COLUMNS)
_BEHAVIOR = format_each("b.{0}", BEHAVIOR_COLUMNS)
_CUSTOMER_FEATURES = f"a.event_timestamp AS rfm_ts, {_RFM}, b.event_timestamp AS behavior_ts, {_BEHAVIOR}"


def _within_ttl(ttl_days: int) -> str:
    return (
        f"{AS_OF} AND r.event_timestamp <= s.event_timestamp + INTERVAL {ttl_days} DAY"
    )


POINT_IN_TIME_JOIN = f"""
SELECT {_REQUEST}, a.event_timestamp AS feature_ts, {_RFM}
FROM entity_requests r {asof_join_sql("rfm_snapshots", "a")}"""

POINT_IN_TIME_STRICT = f"""
SELECT {_REQUEST}, b.event_timestamp AS feature_ts, {_BEHAVIOR}
FROM entity_requests r
{asof_join_sql("behavior_snapshots", "b", "s.event_timestamp < r.event_timestamp")}"""

POINT_IN_TIME_TTL = f"""
SELECT {_REQUEST},
       CASE WHEN a.request_id IS NOT NULL THEN 'found'
            WHEN candidate.request_id IS NOT NULL THEN 'expired' ELSE 'missing' END AS status,
       a.event_timestamp AS feature_ts, {_RFM}
FROM entity_requests r
{asof_join_sql("rfm_snapshots", "candidate")} {asof_join_sql("rfm_snapshots", "a", _within_ttl(30))}"""

POINT_IN_TIME_AVAILABLE = f"""
SELECT {_REQUEST}, a.event_timestamp AS feature_ts, a.created_timestamp, {_RFM}
FROM entity_requests r {asof_join_sql("rfm_snapshots", "a", PUBLISHED)}"""

RETRIEVE_FEATURES = (
    f"SELECT {_REQUEST}, {_CUSTOMER_FEATURES} FROM {join_customer_views()}"
)

RETRIEVE_MULTI_ENTITY = f"""
SELECT r.request_id, r.customer_id, r.event_timestamp, r.stock_code,
       a.event_timestamp AS rfm_ts, a.frequency, a.monetary,
       p.event_timestamp AS product_ts, p.list_price, p.units_in_stock
FROM entity_requests r {asof_join_sql("rfm_snapshots", "a")}
{asof_join_sql("product_snapshots", "p", _within_ttl(90), "stock_code")}"""

POINT_IN_TIME_INVOICE_LINES = f"""
SELECT line_id, l.stock_code, invoice_ts,
       p.event_timestamp AS feature_ts, list_price, units_in_stock
FROM invoice_lines l ASOF LEFT JOIN {select_latest("product_snapshots", "stock_code, event_timestamp")} p
  ON p.stock_code = l.stock_code AND invoice_ts >= p.event_timestamp"""

SCORING_MATRIX = f"""
SELECT r.customer_id, r.event_timestamp, {FILLED_FEATURES} FROM {join_customer_views(LATEST_CUSTOMERS)}"""

_SERVED = "greatest(event_timestamp, created_timestamp) <= TIMESTAMP '2024-03-01'"

ONLINE_LOOKUP = f"""
SELECT customer_id, coalesce(a.event_timestamp, b.event_timestamp) IS NOT NULL AS is_found, {_CUSTOMER_FEATURES}
FROM (SELECT DISTINCT customer_id FROM entity_requests WHERE customer_id IS NOT NULL)
LEFT JOIN {select_latest("rfm_snapshots", "customer_id", _SERVED)} a USING (customer_id)
LEFT JOIN {select_latest("behavior_snapshots", "customer_id", _SERVED)} b USING (customer_id)"""

SERVING_TABLE_LOOKUP = f"""
SELECT request_id, customer_id,
       CASE WHEN a.event_timestamp IS NULL THEN 'missing'
            WHEN a.event_timestamp < TIMESTAMP '2024-07-18' - INTERVAL 30 DAY THEN 'expired'
            ELSE 'found' END AS rfm_status,
       CASE rfm_status WHEN 'found' THEN a.event_timestamp END AS rfm_ts,
       {format_each("CASE rfm_status WHEN 'found' THEN {0} END AS {0}", RFM_COLUMNS)},
       CASE WHEN b.event_timestamp IS NULL THEN 'missing' ELSE 'found' END AS behavior_status,
       b.event_timestamp AS behavior_ts, {format_each("{0}", BEHAVIOR_COLUMNS)}
FROM entity_requests
LEFT JOIN {select_latest("rfm_snapshots", "customer_id")} a USING (customer_id)
LEFT JOIN {select_latest("behavior_snapshots", "customer_id")} b USING (customer_id)"""
