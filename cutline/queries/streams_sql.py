"""DuckDB reference SQL for the output of the jobs in ``streams`` once all input is processed."""

from cutline.queries.common_sql import (
    HAS_JOIN_KEYS,
    BEHAVIOR_COLUMNS,
    OFFLINE_AND_SERVING,
    EVENTS,
    FILLED_FEATURES,
    LINES,
    PUBLISHED,
    format_each,
    exact_days,
    asof_join_sql,
    join_customer_views,
    select_latest,
    number,
    tree_scores,
    whole_days,
    windows,
)
from cutline.queries.features_sql import LABELS_AT_REQUEST_TIME

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELDS = (
    "InvoiceNo",
    "StockCode",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
)
_HAS_INVALID_JSON_TYPE = "json_type(body, '$.{0}') IN ('OBJECT', 'ARRAY', 'BOOLEAN')"
_LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
)


def _parse_integer(column: str) -> str:
    as_decimal = f"try_cast({column} AS DECIMAL(38, 18))"
    is_integer = f"regexp_full_match({column}, '{_DECIMAL}') AND {as_decimal} = trunc({as_decimal})"
    return f"CASE WHEN {is_integer} THEN try_cast({as_decimal} AS BIGINT) END"


STREAM_INGEST_FEED = f"""
WITH bodies AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM invoice_feed),
texts AS (SELECT *, {format_each("json_extract_string(body, '$.{0}') AS raw_{0}", _FIELDS)} FROM bodies),
typed AS (
    SELECT *, raw_InvoiceNo AS invoice_no, raw_StockCode AS stock_code,
           {_parse_integer("raw_Quantity")} AS quantity, {_parse_integer("raw_CustomerID")} AS customer_id,
           CASE WHEN length(raw_InvoiceDate) = 19
                THEN try_strptime(raw_InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
           CASE WHEN regexp_full_match(raw_UnitPrice, '{_DECIMAL}')
                THEN try_cast(raw_UnitPrice AS DOUBLE) END AS unit_price
    FROM texts),
judged AS (
    SELECT *, quantity * unit_price AS revenue,
           coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT'
                  OR {format_each(_HAS_INVALID_JSON_TYPE, _FIELDS, " OR ")}
                  OR (raw_Quantity IS NULL) <> (quantity IS NULL)
                  OR (raw_CustomerID IS NULL) <> (customer_id IS NULL)
                  OR (raw_InvoiceDate IS NULL) <> (invoice_ts IS NULL)
                  OR (raw_UnitPrice IS NULL) <> (unit_price IS NULL) OR isinf(unit_price)
                THEN 'rejected'
                WHEN customer_id IS NULL THEN 'unattributed' ELSE 'ok' END AS status
    FROM typed)
SELECT message_id, status,
       {format_each("CASE status WHEN 'ok' THEN {0} END AS {0}", (*_LINE_COLUMNS, "revenue", "is_cancellation"))}
FROM judged"""

STREAM_FEED_TO_STORES = f"""
WITH lines AS (
    SELECT *, message_id AS line_id FROM ({STREAM_INGEST_FEED})
    WHERE status = 'ok' AND invoice_ts IS NOT NULL),
cutoffs AS (
    SELECT DISTINCT epoch_us(t) AS cutoff_id, t AS event_timestamp,
           t - INTERVAL 90 DAY AS window_start
    FROM (SELECT time_bucket(INTERVAL 30 DAY, invoice_ts, TIMESTAMP '2023-01-01') + to_days(later)
          FROM lines, (VALUES (30), (60), (90)) steps (later)) times (t)
    WHERE t <= (SELECT max(received_ts) FROM invoice_feed)),
{windows()},
stored AS (SELECT * FROM features)
{OFFLINE_AND_SERVING}"""

STREAMING_WINDOW_FEATURES = f"""
WITH {LINES},
counted AS (
    SELECT *, time_bucket(INTERVAL 30 DAY, invoice_ts, TIMESTAMP '2023-01-01') + to_days(later)
                  AS event_timestamp
    FROM bought, (VALUES (30), (60), (90)) steps (later)
    WHERE loaded_ts <= invoice_ts + INTERVAL 7 DAY)
SELECT customer_id, event_timestamp,
       {whole_days("max(invoice_ts)", "event_timestamp")} AS recency_days,
       count(DISTINCT invoice_no) AS frequency, coalesce(sum(revenue), 0) AS monetary
FROM counted GROUP BY 1, 2"""

STREAM_PRODUCT_INTERACTIONS = """
SELECT stock_code, (event_ts::DATE + later::INT)::TIMESTAMP AS event_timestamp,
       count(*) AS n_events, count(*) FILTER (event_type = 'product_view') AS n_views,
       count(*) FILTER (event_type = 'add_to_cart') AS n_carts
FROM (SELECT DISTINCT * FROM telemetry), range(1, 8) midnights (later)
WHERE stock_code IS NOT NULL AND received_ts <= event_ts + INTERVAL 3 DAY
GROUP BY 1, 2"""

STREAM_CUSTOMER_TOTALS = f"""
WITH {LINES}
SELECT customer_id, min(invoice_ts) FILTER (NOT is_cancellation) AS first_purchase_ts,
       max(invoice_ts) FILTER (NOT is_cancellation) AS last_purchase_ts,
       count(DISTINCT invoice_no) FILTER (NOT is_cancellation) AS n_orders,
       count(DISTINCT invoice_no) FILTER (is_cancellation) AS n_cancelled,
       coalesce(sum(revenue) FILTER (NOT is_cancellation), 0) AS monetary
FROM lines GROUP BY 1"""

STREAM_DECAYED_ACTIVITY = f"""
WITH {EVENTS},
aged AS (SELECT *, max(event_ts) OVER (PARTITION BY customer_id) AS last_event_ts FROM browsing)
SELECT customer_id, last_event_ts, count(*) AS n_events, sum(weight) AS decayed_events,
       coalesce(sum(weight * {number("dwell_seconds")}), 0) AS decayed_dwell
FROM (SELECT *, pow(0.5, {exact_days("event_ts", "last_event_ts")} / 14) AS weight FROM aged)
GROUP BY 1, 2"""

STREAM_ONLINE_UPSERT = (
    f"SELECT * FROM {select_latest('product_snapshots', 'stock_code')}"
)

STREAM_FEATURE_RETRIEVAL = f"""
SELECT r.request_id, r.customer_id, r.event_timestamp, b.event_timestamp AS feature_ts,
       {format_each("{0}", BEHAVIOR_COLUMNS)}
FROM entity_requests r {asof_join_sql("behavior_snapshots", "b", PUBLISHED)}"""

STREAM_SCORE_REQUESTS = f"""
WITH RECURSIVE inputs AS (
    SELECT r.request_id, r.customer_id, r.event_timestamp,
           coalesce(a.request_id, b.request_id) IS NOT NULL AS has_features, {FILLED_FEATURES}
    FROM {join_customer_views()} WHERE {HAS_JOIN_KEYS}),
{tree_scores("request_id")}
SELECT request_id, customer_id, event_timestamp, has_features, purchase_probability,
       purchase_predicted
FROM scored"""

STREAM_PURCHASE_LABELS = f"""
SELECT request_id, customer_id, event_timestamp, next_purchase_ts AS first_purchase_ts,
       CASE purchased_online WHEN 1 THEN 'purchased' WHEN 0 THEN 'not_purchased' ELSE 'pending' END
           AS status
FROM ({LABELS_AT_REQUEST_TIME}) r WHERE {HAS_JOIN_KEYS}"""
