"""DuckDB SQL equivalents of the queries in ``features``."""

from cutline.queries.common_sql import (
    HAS_JOIN_KEYS,
    EVENTS,
    LINES,
    WITH_CALENDAR_CUTOFFS,
    WITH_ROLLING_CUTOFFS,
    ahead,
    deduplicate_view,
    exact_days,
    number,
    in_trailing_window,
    whole_days,
)

ROLLING_CUTOFFS = f"""
WITH {LINES},
settings (w, h, s) AS (VALUES (90, 30, 30), (30, 30, 15), (365, 365, 30)),
grid AS (
    SELECT *, unnest(generate_series(lo + to_days(w), hi - to_days(h), to_days(s))) AS t
    FROM settings, (SELECT min(invoice_ts) AS lo, max(invoice_ts) AS hi FROM lines))
SELECT w::BIGINT AS window_days, h::BIGINT AS horizon_days, s::BIGINT AS step_days,
       row_number() OVER (PARTITION BY w, h, s ORDER BY t) AS cutoff_no, t AS event_timestamp,
       t - to_days(w) AS window_start, t + to_days(h) AS label_end
FROM grid"""

RFM_FEATURES = f"{WITH_CALENDAR_CUTOFFS} SELECT * FROM rfm"

BEHAVIOR_FEATURES = f"{WITH_CALENDAR_CUTOFFS} SELECT * FROM behavior"

PURCHASE_LABELS = f"""{WITH_CALENDAR_CUTOFFS}
SELECT *, event_timestamp + INTERVAL 30 DAY <= (SELECT max(invoice_ts) FROM lines)
              AS horizon_complete
FROM spine"""

LABEL_SPINE = (
    f"{WITH_ROLLING_CUTOFFS} SELECT customer_id, event_timestamp, purchased FROM spine"
)

INVOICE_ROLLUP = f"""
WITH {LINES}
SELECT customer_id, invoice_no, count(*) AS n_lines, coalesce(sum(revenue), 0) AS order_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS order_qty, arg_min(invoice_ts, line_id) AS order_date
FROM bought WHERE invoice_no IS NOT NULL GROUP BY 1, 2"""

PURCHASE_GAPS = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, invoice_no, order_date, order_no, gap_days
FROM window_orders"""

_ORDER_WINDOWS = ", ".join(
    f"""
       count(*) FILTER {in_window} AS n_orders_{days}d,
       coalesce(sum(e.order_revenue) FILTER {in_window}, 0) AS revenue_{days}d"""
    for days in (7, 30, 90)
    for in_window in [in_trailing_window("e.order_date", "o.order_date", days)]
)

INVOICE_TRAILING_FEATURES = f"""
WITH invoices AS ({INVOICE_ROLLUP})
SELECT o.customer_id, o.invoice_no, o.order_date, {_ORDER_WINDOWS},
       {whole_days("max(e.order_date)", "o.order_date")} AS days_since_previous
FROM invoices o
LEFT JOIN invoices e ON e.customer_id = o.customer_id AND e.order_date < o.order_date
GROUP BY 1, 2, 3"""

CUSTOMER_PRODUCT_RFM = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, stock_code,
       {whole_days("max(invoice_ts)", "event_timestamp")} AS recency_days,
       count(DISTINCT invoice_no) FILTER (invoice_ts >= window_start) AS frequency,
       coalesce(sum(revenue) FILTER (invoice_ts >= window_start), 0) AS monetary,
       {whole_days("min(invoice_ts)", "event_timestamp")} AS tenure_days
FROM history WHERE NOT is_cancellation AND stock_code IS NOT NULL
GROUP BY 1, 2, 3 HAVING bool_or(invoice_ts >= window_start)"""

_CUSTOMER_WINDOWS = ", ".join(
    f"""
       count(*) FILTER {in_window} AS n_lines_{days}d,
       coalesce(sum(revenue) FILTER {in_window}, 0) AS revenue_{days}d,
       avg(revenue) FILTER {in_window} AS avg_revenue_{days}d"""
    for days in (7, 30, 90)
    for in_window in [in_trailing_window("invoice_ts", "event_timestamp", days)]
)

CUSTOMER_ROLLING_AGGREGATES = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, {_CUSTOMER_WINDOWS} FROM window_bought GROUP BY 1, 2"""

DECAYED_SPEND = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, sum(weight) FILTER (NOT is_cancellation) AS decayed_lines,
       coalesce(sum(weight * revenue) FILTER (NOT is_cancellation), 0) AS decayed_revenue,
       coalesce(sum(weight * revenue) FILTER (is_cancellation), 0) AS decayed_returns
FROM (SELECT *, pow(0.5, {exact_days("invoice_ts", "event_timestamp")} / 30) AS weight
      FROM window_lines)
GROUP BY 1, 2 HAVING bool_or(NOT is_cancellation)"""

_WITH_BROWSING_CUTOFFS = f"""
WITH {EVENTS},
cutoffs AS (
    SELECT unnest(generate_series(min(event_ts) + INTERVAL 90 DAY, max(event_ts), INTERVAL 30 DAY))
               AS event_timestamp
    FROM browsing),
window_events AS (
    SELECT *, pow(0.5, {exact_days("event_ts", "event_timestamp")} / 14) AS weight
    FROM cutoffs JOIN browsing ON {in_trailing_window("event_ts", "event_timestamp", 90)})"""

INTERACTION_FREQUENCY = f"""{_WITH_BROWSING_CUTOFFS}
SELECT customer_id, event_timestamp, event_type, count(*) AS n_events,
       count(*) / 90 AS events_per_day, count(DISTINCT event_ts::DATE) AS active_days,
       {whole_days("max(event_ts)", "event_timestamp")} AS recency_days
FROM window_events WHERE event_type IS NOT NULL GROUP BY 1, 2, 3"""

DECAYED_INTERACTIONS = f"""{_WITH_BROWSING_CUTOFFS}
SELECT customer_id, event_timestamp, count(*) AS n_events, sum(weight) AS decayed_events,
       coalesce(sum(weight) FILTER (event_type = 'add_to_cart'), 0) AS decayed_carts,
       coalesce(sum(weight * {number("dwell_seconds")}), 0) AS decayed_dwell
FROM window_events GROUP BY 1, 2"""

_IN_REQUEST_WINDOW = in_trailing_window("invoice_ts", "r.event_timestamp", 90)

FEATURES_AT_REQUEST_TIME = f"""
WITH {LINES}
SELECT request_id, r.customer_id, r.event_timestamp,
       {whole_days(f"max(invoice_ts) FILTER {_IN_REQUEST_WINDOW}", "r.event_timestamp")}
           AS recency_days,
       CASE WHEN {HAS_JOIN_KEYS}
            THEN count(DISTINCT invoice_no) FILTER {_IN_REQUEST_WINDOW} END AS frequency,
       CASE WHEN {HAS_JOIN_KEYS}
            THEN coalesce(sum(revenue) FILTER {_IN_REQUEST_WINDOW}, 0) END AS monetary,
       {whole_days("min(invoice_ts)", "r.event_timestamp")} AS tenure_days
FROM entity_requests r
LEFT JOIN bought b ON b.customer_id = r.customer_id AND invoice_ts < r.event_timestamp
GROUP BY 1, 2, 3"""

LABELS_AT_REQUEST_TIME = f"""
WITH {LINES}
SELECT request_id, r.customer_id, r.event_timestamp, min(invoice_ts) AS next_purchase_ts,
       CASE WHEN min(invoice_ts) IS NOT NULL THEN 1
            WHEN {HAS_JOIN_KEYS}
             AND r.event_timestamp + INTERVAL 30 DAY <= (SELECT max(invoice_ts) FROM lines) THEN 0
       END::BIGINT AS purchased_online
FROM entity_requests r
LEFT JOIN bought b ON b.customer_id = r.customer_id AND {ahead("invoice_ts", "r.event_timestamp")}
GROUP BY 1, 2, 3"""


def _quintile_score(value: str, direction: str = "ASC") -> str:
    """Return SQL for ``ceil(5 * cume_dist)`` over the non-null values of each snapshot."""
    total_count = f"count({value}) OVER (PARTITION BY event_timestamp)"
    cume_count = f"count({value}) OVER (PARTITION BY event_timestamp ORDER BY {value} {direction})"
    return f"CASE WHEN {value} IS NOT NULL THEN (5 * {cume_count} + {total_count} - 1) // {total_count} END"


RFM_SCORES = f"""
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code
FROM (SELECT customer_id, event_timestamp, {_quintile_score("recency_days", "DESC")} AS r_score,
             {_quintile_score("frequency")} AS f_score, {_quintile_score(number("monetary"))} AS m_score
      FROM {deduplicate_view("rfm_snapshots")})"""

RFM_SEGMENT_PURCHASE_RATES = f"""{WITH_ROLLING_CUTOFFS}
SELECT event_timestamp, r_score, f_score, count(*) AS n_customers,
       sum(purchased)::BIGINT AS n_purchased, avg(purchased) AS purchase_rate
FROM (SELECT event_timestamp, purchased, {_quintile_score("recency_days", "DESC")} AS r_score,
             {_quintile_score("frequency")} AS f_score
      FROM rfm JOIN spine USING (customer_id, event_timestamp))
GROUP BY 1, 2, 3"""

EXACT_PRODUCT_BUYERS = f"""{WITH_ROLLING_CUTOFFS}
SELECT stock_code, event_timestamp, count(*) AS n_lines, count(DISTINCT customer_id) AS buyers
FROM window_bought WHERE stock_code IS NOT NULL GROUP BY 1, 2"""

EXACT_CUSTOMER_VARIETY = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, count(*) AS n_lines, count(DISTINCT invoice_no) AS frequency,
       count(DISTINCT stock_code) AS unique_products
FROM window_bought GROUP BY 1, 2"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {LINES},
daily AS (SELECT customer_id, invoice_ts::DATE AS sold_on, count(*) AS n FROM bought GROUP BY 1, 2),
later AS (SELECT w, unnest(generate_series(1, w)) AS d FROM (VALUES (7), (30), (90)) lengths (w))
SELECT w::BIGINT AS window_days, (sold_on + d::INT)::TIMESTAMP AS event_timestamp,
       sum(n)::BIGINT AS n_lines, count(DISTINCT customer_id) AS customers
FROM daily, later GROUP BY 1, 2"""
