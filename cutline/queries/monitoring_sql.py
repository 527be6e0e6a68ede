"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from cutline.queries.common_sql import (
    HAS_JOIN_KEYS,
    CALENDAR,
    FEATURE_COLUMNS,
    GRID,
    LINES,
    PUBLISHED,
    RFM_COLUMNS,
    VIEWS,
    ahead,
    deduplicate_view,
    exact_days,
    asof_join_sql,
    join_customer_views,
    number,
    rank_auc,
    in_trailing_window,
)

INGEST_AUDIT = f"""
SELECT date_trunc('month', loaded_ts)::DATE AS month_start, count(*) AS n_lines,
       count(*) - count(customer_id) AS n_unattributed,
       count(customer_id) FILTER (invoice_ts IS NULL) AS n_no_time,
       count(customer_id) FILTER (invoice_no IS NULL) AS n_no_invoice,
       count(customer_id) FILTER ({number("quantity * unit_price")} IS NULL) AS n_no_revenue,
       count(customer_id) FILTER (starts_with(invoice_no, 'C')) AS n_cancellations,
       count(customer_id) FILTER (loaded_ts > invoice_ts + INTERVAL 48 HOUR) AS n_late,
       count(customer_id) FILTER (copy_no > 1) AS n_repeated
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, invoice_no, stock_code, quantity,
                                   invoice_ts, unit_price ORDER BY line_id) AS copy_no
      FROM invoice_lines)
GROUP BY 1"""

ASSIGN_CUTOFFS = f"""
WITH {LINES}, {CALENDAR}
SELECT cutoff_id, event_timestamp AS cutoff_ts,
       (SELECT count(*) FROM lines
        WHERE invoice_ts >= window_start AND invoice_ts < event_timestamp) AS n_window_lines,
       (SELECT count(*) FROM bought
        WHERE invoice_ts >= window_start AND invoice_ts < event_timestamp) AS n_window_purchases,
       (SELECT count(*) FROM bought WHERE invoice_ts < event_timestamp) AS n_history_purchases,
       (SELECT count(*) FROM bought WHERE {ahead("invoice_ts", "event_timestamp")})
           AS n_label_purchases
FROM cutoffs"""

_IN_WINDOW = in_trailing_window("invoice_ts", "event_timestamp", 90)

ACTIVE_CUSTOMERS = f"""
WITH {LINES}, {GRID},
states AS (
    SELECT event_timestamp, customer_id,
           bool_or(NOT is_cancellation AND {_IN_WINDOW}) AS active,
           bool_or(NOT is_cancellation AND invoice_ts < window_start) AS bought_earlier,
           bool_or(is_cancellation AND {_IN_WINDOW}) AS cancels,
           bool_or(NOT is_cancellation AND {ahead("invoice_ts", "event_timestamp")}) AS will_buy
    FROM cutoffs, lines GROUP BY 1, 2)
SELECT event_timestamp, count(*) FILTER (active) AS n_active,
       count(*) FILTER (active AND NOT bought_earlier) AS n_new,
       count(*) FILTER (was_active AND NOT active) AS n_lapsed,
       count(*) FILTER (cancels AND NOT active) AS n_cancel_only,
       count(*) FILTER (will_buy) AS n_future_buyers
FROM (SELECT *, lag(active) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS was_active
      FROM states)
GROUP BY 1"""

FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT '{column}' AS feature, event_timestamp, {number(f'{column}::DOUBLE')} AS v "
    f"FROM {deduplicate_view(table)}"
    for _, table, columns in VIEWS
    for column in columns
)

FEATURE_PROFILE = f"""
SELECT feature, event_timestamp, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(v) THEN v END AS x FROM ({FEATURE_VALUES}))
GROUP BY 1, 2"""

FEATURE_DRIFT = f"""
WITH stored AS (
    SELECT *, event_timestamp = min(event_timestamp) OVER (PARTITION BY feature) AS is_baseline
    FROM ({FEATURE_VALUES})),
edges AS (
    SELECT feature, sorted[(k * len(sorted) + 9) // 10] AS edge
    FROM (SELECT feature, list(v ORDER BY v) AS sorted FROM stored
          WHERE is_baseline AND v IS NOT NULL GROUP BY 1), range(1, 10) deciles (k)),
binned AS (
    SELECT *, CASE WHEN v IS NULL THEN 10
                   ELSE (SELECT count(*) FROM edges e WHERE e.feature = s.feature AND edge < v)
              END AS bin
    FROM stored s),
shares AS (
    SELECT feature, event_timestamp, is_baseline, k, count(*) AS n_rows,
           (count(*) FILTER (bin = k) + 0.5::DOUBLE) / (count(*) + 5.5) AS share
    FROM binned, range(11) bins (k) GROUP BY ALL)
SELECT feature, p.event_timestamp, p.n_rows, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q USING (feature, k) WHERE q.is_baseline AND NOT p.is_baseline
GROUP BY ALL"""

_MONTH = "date_trunc('month', r.event_timestamp)::DATE AS month_start"

FEATURE_FRESHNESS = " UNION ALL ".join(f"""
SELECT '{name}' AS view_name, month_start, count(*) AS n_requests, count(age) AS n_matched,
       count(*) FILTER (age > 30) AS n_stale, avg(age) AS avg_age_days, max(age) AS max_age_days
FROM (SELECT {_MONTH}, {exact_days("a.event_timestamp", "r.event_timestamp")} AS age
      FROM entity_requests r {asof_join_sql(table, "a")} WHERE {HAS_JOIN_KEYS})
GROUP BY month_start""" for name, table, _ in VIEWS)

LEAKAGE_AUDIT = " UNION ALL ".join(f"""
SELECT r.request_id, '{name}' AS view_name, a.event_timestamp AS feature_ts, a.created_timestamp,
       (epoch_us(a.created_timestamp) - epoch_us(r.event_timestamp)) // 1000000 AS lead_seconds,
       b.event_timestamp AS available_ts
FROM entity_requests r {asof_join_sql(table, "a")} {asof_join_sql(table, "b", PUBLISHED)}
WHERE a.created_timestamp > r.event_timestamp""" for name, table, _ in VIEWS)

_OFFLINE_ONLINE_VALUES = " UNION ALL ".join(
    f"SELECT month_start, '{column}' AS feature, {number(f'offline.{column}')} AS offline, "
    f"{number(f'online.{column}')} AS online FROM answers"
    for column in RFM_COLUMNS
)

ONLINE_OFFLINE_SKEW = f"""
WITH answers AS (
    SELECT {_MONTH}, a AS offline, b AS online
    FROM entity_requests r {asof_join_sql("rfm_snapshots", "a")}
    {asof_join_sql("rfm_snapshots", "b", "s.created_timestamp <= date_trunc('day', r.event_timestamp)")}
    WHERE {HAS_JOIN_KEYS})
SELECT month_start, feature, count(*) AS n_requests,
       count(*) FILTER ((offline IS NULL) <> (online IS NULL)) AS n_one_missing,
       count(*) FILTER (offline <> online) AS n_different,
       (n_one_missing + n_different) / n_requests AS skew_rate
FROM ({_OFFLINE_ONLINE_VALUES}) GROUP BY 1, 2"""

_FETCHED_VALUES = " UNION ALL ".join(
    f"SELECT '{column}' AS feature, purchased, {number(f'{column}::DOUBLE')} AS v FROM fetched"
    for column in FEATURE_COLUMNS
)

FEATURE_SIGNAL = f"""
WITH fetched AS (
    SELECT purchased, {", ".join(FEATURE_COLUMNS)} FROM {join_customer_views()}
    WHERE {HAS_JOIN_KEYS} AND purchased IN (0, 1)),
filled AS (SELECT *, coalesce(v, 0) AS x FROM ({_FETCHED_VALUES}))
SELECT feature, count(x) AS n_rows, count(x) - count(v) AS n_filled,
       avg(x) FILTER (purchased = 1) AS mean_buyers, avg(x) FILTER (purchased = 0) AS mean_others,
       any_value(roc_auc) AS roc_auc
FROM (SELECT unnest({list(FEATURE_COLUMNS)}) AS feature)
LEFT JOIN filled USING (feature) LEFT JOIN ({rank_auc("filled", "feature", "x")}) USING (feature)
GROUP BY 1"""
