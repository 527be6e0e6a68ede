"""DuckDB reference SQL for the queries in ``steps``."""

from cutline.queries.common_sql import (
    HAS_JOIN_KEYS,
    FILLED_FEATURES,
    LATEST_CUSTOMERS,
    LINES,
    WITH_ROLLING_CUTOFFS,
    TRAIN_TEST_SPLIT,
    ahead,
    deduplicate_view,
    join_customer_views,
)

DATE_RANGE = f"""
WITH {LINES} SELECT min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts FROM lines"""

TRAILING_WINDOW = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, line_id, revenue, is_cancellation FROM window_lines"""

FORWARD_PURCHASES = f"""{WITH_ROLLING_CUTOFFS}
SELECT customer_id, event_timestamp, line_id, invoice_ts
FROM cutoffs JOIN bought ON {ahead("invoice_ts", "event_timestamp")}"""

SPINE_SUMMARY = f"""{WITH_ROLLING_CUTOFFS}
SELECT count(*) AS n_rows, count(DISTINCT event_timestamp) AS n_cutoffs FROM spine"""

TEMPORAL_SPLIT = f"""{WITH_ROLLING_CUTOFFS}, {TRAIN_TEST_SPLIT}
SELECT customer_id, event_timestamp, purchased, split_name FROM sides"""

SCAN_FEATURE_VIEW = f"SELECT * FROM {deduplicate_view('behavior_snapshots')}"

LATEST_ENTITIES = f"SELECT customer_id, event_timestamp FROM {LATEST_CUSTOMERS}"

FEATURE_MATRIX = f"""
SELECT r.request_id, purchased, {FILLED_FEATURES} FROM {join_customer_views()}
WHERE {HAS_JOIN_KEYS} AND purchased IN (0, 1)"""
