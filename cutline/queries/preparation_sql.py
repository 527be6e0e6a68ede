"""DuckDB SQL equivalents of the queries in ``preparation``."""

from cutline.queries.common_sql import (
    BEHAVIOR_COLUMNS,
    EVENTS,
    FEATURE_COLUMNS,
    GRID,
    LINES,
    WITH_ROLLING_CUTOFFS,
    RFM_COLUMNS,
    VIEWS,
    deduplicate_view,
    format_each,
    select_latest,
    number,
    in_trailing_window,
    whole_days,
    windows,
)

CLEAN_TRANSACTIONS = f"""
SELECT line_id, invoice_no, stock_code, description, quantity, invoice_ts,
       {number("unit_price")} AS unit_price, customer_id, country,
       {number("quantity * unit_price")} AS revenue,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation
FROM invoice_lines WHERE customer_id IS NOT NULL"""

FEATURE_BACKFILL = f"{WITH_ROLLING_CUTOFFS} SELECT * FROM features"

_INVALID_VALUE_CONDITIONS = {
    "recency_days": "recency_days NOT BETWEEN 0 AND 90",
    "monetary": "false",
    "avg_order_value": "false",
    "avg_basket_size": "false",
    "return_rate": "return_rate < 0 OR return_rate >= 1",
}

APPLY_FEATURE_VIEWS = " UNION ALL ".join(f"""
SELECT '{name}' AS view_name, '{column}' AS feature,
       CASE typeof(max({column})) WHEN 'BIGINT' THEN 'Int64' ELSE 'Float64' END AS dtype,
       count(*) AS n_rows, count(DISTINCT (customer_id, event_timestamp)) AS n_keys,
       count(*) - count({number(column)}) AS n_missing,
       count({number(column)})
           FILTER (isinf({column}) OR {_INVALID_VALUE_CONDITIONS.get(column, f"{column} < 0")}) AS n_invalid
FROM {table}""" for name, table, columns in VIEWS for column in columns)

MATERIALIZE_RANGE = f"""
WITH {LINES}, {GRID},
{windows("event_timestamp >= TIMESTAMP '2023-10-01' OR loaded_ts < event_timestamp")}
SELECT customer_id, event_timestamp, event_timestamp::DATE AS snapshot_date,
       {format_each("{0}", FEATURE_COLUMNS)}
FROM features WHERE event_timestamp < TIMESTAMP '2024-04-01'"""

INCREMENTAL_BACKFILL = f"""
WITH {LINES},
bounds AS (
    SELECT min(invoice_ts) FILTER (loaded_ts < TIMESTAMP '2024-01-01') + INTERVAL 90 DAY AS first_1,
           max(invoice_ts) FILTER (loaded_ts < TIMESTAMP '2024-01-01') - INTERVAL 30 DAY AS last_1,
           min(invoice_ts) + INTERVAL 90 DAY AS first_2, max(invoice_ts) - INTERVAL 30 DAY AS last_2
    FROM lines),
cutoffs AS (
    SELECT epoch_us(t) AS cutoff_id, t AS event_timestamp, t - INTERVAL 90 DAY AS window_start,
           CASE WHEN t BETWEEN first_1 AND last_1 THEN 1 ELSE 2 END::BIGINT AS run_no
    FROM (SELECT *, unnest(generate_series(if(first_1 <= last_1, first_1, first_2),
                                           last_2, INTERVAL 30 DAY)) AS t
          FROM bounds)),
{windows("run_no = 2 OR loaded_ts < TIMESTAMP '2024-01-01'")}
SELECT customer_id, event_timestamp, run_no, {format_each("{0}", RFM_COLUMNS)}
FROM rfm JOIN cutoffs USING (cutoff_id, event_timestamp)"""

DAILY_RFM_FEATURES = f"""
WITH {LINES},
cutoffs AS (
    SELECT unnest(generate_series(min(invoice_ts) + INTERVAL 90 DAY,
                  max(invoice_ts) - INTERVAL 30 DAY, INTERVAL 1 DAY)) AS event_timestamp
    FROM lines),
firsts AS (SELECT customer_id, min(invoice_ts) AS first_ts FROM bought GROUP BY 1)
SELECT customer_id, event_timestamp,
       {whole_days("max(invoice_ts)", "event_timestamp")} AS recency_days,
       count(DISTINCT invoice_no) AS frequency, coalesce(sum(revenue), 0) AS monetary,
       {whole_days("min(first_ts)", "event_timestamp")} AS tenure_days
FROM cutoffs JOIN bought ON {in_trailing_window("invoice_ts", "event_timestamp", 90)}
JOIN firsts USING (customer_id)
GROUP BY 1, 2"""

_PRODUCT_WINDOWS = ", ".join(
    f"""
       count(DISTINCT (customer_id, invoice_no))
           FILTER ({in_window} AND invoice_no IS NOT NULL) AS n_orders_{days}d,
       coalesce(sum(quantity) FILTER {in_window}, 0)::BIGINT AS units_{days}d,
       avg({number("unit_price")}) FILTER {in_window} AS avg_price_{days}d"""
    for days in (7, 30, 90)
    for in_window in [in_trailing_window("invoice_ts", "event_timestamp", days)]
)

PRODUCT_ROLLING_AGGREGATES = f"""{WITH_ROLLING_CUTOFFS}
SELECT stock_code, event_timestamp, {_PRODUCT_WINDOWS}
FROM window_bought WHERE stock_code IS NOT NULL GROUP BY 1, 2"""

LATE_LINE_RESTATEMENT = f"""{WITH_ROLLING_CUTOFFS},
whole AS (
    SELECT customer_id, event_timestamp,
           count(*) FILTER (loaded_ts >= event_timestamp) AS n_late_lines,
           count(DISTINCT invoice_no) AS frequency_now, coalesce(sum(revenue), 0) AS monetary_now
    FROM window_bought GROUP BY 1, 2),
known AS (
    SELECT customer_id, event_timestamp, count(DISTINCT invoice_no) AS frequency_then,
           coalesce(sum(revenue), 0) AS monetary_then
    FROM window_bought WHERE loaded_ts < event_timestamp GROUP BY 1, 2)
SELECT customer_id, event_timestamp,
       CASE WHEN frequency_then IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       n_late_lines, frequency_then, frequency_now, monetary_then, monetary_now
FROM whole LEFT JOIN known USING (customer_id, event_timestamp) WHERE n_late_lines > 0"""

RESTATE_RFM_VIEW = f"""
WITH first_known AS (
    WITH {LINES}, {GRID}, {windows("loaded_ts < event_timestamp")} SELECT * FROM rfm),
corrected AS (
    SELECT * FROM ({WITH_ROLLING_CUTOFFS} SELECT * FROM rfm)
    SEMI JOIN ({LATE_LINE_RESTATEMENT}) USING (customer_id, event_timestamp))
SELECT customer_id, event_timestamp, {format_each("{0}", RFM_COLUMNS)}, count(*) OVER same AS n_versions
FROM (SELECT *, 1 AS edition FROM first_known UNION ALL SELECT *, 2 FROM corrected)
WINDOW same AS (PARTITION BY customer_id, event_timestamp)
QUALIFY edition = max(edition) OVER same"""

MERGE_SNAPSHOT_CORRECTIONS = f"""
SELECT customer_id, event_timestamp, event_timestamp::DATE AS snapshot_date,
       {format_each("{0}", RFM_COLUMNS)}, created_timestamp, n_versions
FROM {deduplicate_view("rfm_snapshots")}
JOIN (SELECT customer_id, event_timestamp, count(DISTINCT created_timestamp) AS n_versions
      FROM rfm_snapshots GROUP BY 1, 2) USING (customer_id, event_timestamp)"""

ADD_FEATURE_BACKFILL = f"""
WITH {EVENTS}
SELECT s.customer_id, event_timestamp, {format_each("{0}", RFM_COLUMNS)},
       count(*) FILTER {in_trailing_window("event_ts", "event_timestamp", 30)} AS n_events_30d,
       {whole_days("max(event_ts)", "event_timestamp")} AS days_since_event
FROM {deduplicate_view("rfm_snapshots")} s
LEFT JOIN browsing e ON e.customer_id = s.customer_id AND event_ts < event_timestamp
GROUP BY 1, 2, 3, 4, 5, 6"""

ONLINE_STORE_REFRESH = f"""
SELECT customer_id, a.event_timestamp AS rfm_ts, {format_each("{0}", RFM_COLUMNS)},
       b.event_timestamp AS behavior_ts, {format_each("{0}", BEHAVIOR_COLUMNS)}
FROM {select_latest("rfm_snapshots", "customer_id")} a
FULL JOIN {select_latest("behavior_snapshots", "customer_id")} b USING (customer_id)"""
