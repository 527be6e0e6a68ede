"""SQL fragments shared by the DuckDB reference queries.

The reference queries define the expected results as simply as possible, with range joins and full
per-group sorts. They are meant for small datasets and are independent of the Spark implementation.
"""

RFM_COLUMNS = ("recency_days", "frequency", "monetary", "tenure_days")
BEHAVIOR_COLUMNS = (
    "avg_order_value",
    "avg_basket_size",
    "n_unique_products",
    "return_rate",
    "avg_days_between_purchases",
)
FEATURE_COLUMNS = RFM_COLUMNS + BEHAVIOR_COLUMNS
VIEWS = (
    ("customer_rfm_features", "rfm_snapshots", RFM_COLUMNS),
    ("customer_behavior_features", "behavior_snapshots", BEHAVIOR_COLUMNS),
)


def format_each(template: str, values: tuple, separator: str = ", ") -> str:
    """Format ``template`` with each value as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def whole_days(start: str, end: str) -> str:
    """Return SQL for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def exact_days(start: str, end: str) -> str:
    """Return SQL for the fractional number of days between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000)"


def number(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def in_trailing_window(timestamp: str, end: str, days: int) -> str:
    """Return a predicate that checks whether ``timestamp`` is in ``[end - days, end)``."""
    return f"({timestamp} >= {end} - INTERVAL {days} DAY AND {timestamp} < {end})"


def ahead(timestamp: str, start: str) -> str:
    """Return a predicate that checks whether ``timestamp`` is in ``[start, start + 30 days)``."""
    return f"({timestamp} >= {start} AND {timestamp} < {start} + INTERVAL 30 DAY)"


def lines_ctes(table: str) -> str:
    """Return the CTEs ``lines`` (cleaned invoice lines) and ``bought`` (without cancellations)."""
    return f"""
lines AS (
    SELECT *, {number("quantity * unit_price")} AS revenue,
           coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation
    FROM {table} WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
bought AS (SELECT * FROM lines WHERE NOT is_cancellation)"""


LINES = lines_ctes("invoice_lines")

GRID = """
cutoffs AS (
    SELECT epoch_us(t) AS cutoff_id, t AS event_timestamp, t - INTERVAL 90 DAY AS window_start
    FROM (SELECT unnest(generate_series(min(invoice_ts) + INTERVAL 90 DAY,
                                        max(invoice_ts) - INTERVAL 30 DAY, INTERVAL 30 DAY)) AS t
          FROM lines))"""

CALENDAR = """
cutoffs AS (
    SELECT cutoff_id, cutoff_ts AS event_timestamp,
           cutoff_ts - to_days(window_days::INT) AS window_start
    FROM cutoff_calendar WHERE cutoff_ts IS NOT NULL AND window_days BETWEEN 1 AND 3650)"""


def windows(history_filter: str = "true") -> str:
    """Return CTEs that join ``lines`` to ``cutoffs`` and derive per-cutoff features and labels."""
    return f"""
history AS (
    SELECT * FROM cutoffs JOIN lines ON invoice_ts < event_timestamp WHERE {history_filter}),
window_lines AS (SELECT * FROM history WHERE invoice_ts >= window_start),
window_bought AS (SELECT * FROM window_lines WHERE NOT is_cancellation),
rfm AS (
    SELECT cutoff_id, customer_id, event_timestamp,
           {whole_days("max(invoice_ts)", "event_timestamp")} AS recency_days,
           count(DISTINCT invoice_no) FILTER (invoice_ts >= window_start) AS frequency,
           coalesce(sum(revenue) FILTER (invoice_ts >= window_start), 0) AS monetary,
           {whole_days("min(invoice_ts)", "event_timestamp")} AS tenure_days
    FROM history WHERE NOT is_cancellation
    GROUP BY 1, 2, 3 HAVING bool_or(invoice_ts >= window_start)),
window_orders AS (
    SELECT *, row_number() OVER in_time AS order_no,
           {whole_days("lag(order_date) OVER in_time", "order_date")} AS gap_days
    FROM (SELECT cutoff_id, customer_id, event_timestamp, invoice_no,
                 coalesce(sum(revenue), 0) AS order_revenue,
                 coalesce(sum(quantity), 0) AS order_qty,
                 arg_min(invoice_ts, line_id) AS order_date
          FROM window_bought WHERE invoice_no IS NOT NULL GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY cutoff_id, customer_id ORDER BY order_date, invoice_no)),
behavior AS (
    SELECT cutoff_id, customer_id, event_timestamp, {format_each("{0}", BEHAVIOR_COLUMNS)}
    FROM (SELECT cutoff_id, customer_id, event_timestamp, avg(order_revenue) AS avg_order_value,
                 avg(order_qty) AS avg_basket_size,
                 coalesce(avg(gap_days), 0) AS avg_days_between_purchases
          FROM window_orders GROUP BY ALL)
    JOIN (SELECT cutoff_id, customer_id,
                 count(DISTINCT stock_code) FILTER (NOT is_cancellation) AS n_unique_products,
                 count(DISTINCT invoice_no) FILTER (is_cancellation)
                     / count(DISTINCT invoice_no) AS return_rate
          FROM window_lines GROUP BY ALL) USING (cutoff_id, customer_id)),
features AS (
    SELECT customer_id, event_timestamp, {format_each("{0}", FEATURE_COLUMNS)}
    FROM rfm LEFT JOIN behavior USING (cutoff_id, customer_id, event_timestamp)),
spine AS (
    SELECT cutoff_id, customer_id, event_timestamp,
           (EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = active.customer_id
                    AND {ahead("b.invoice_ts", "active.event_timestamp")}))::BIGINT AS purchased
    FROM (SELECT DISTINCT cutoff_id, customer_id, event_timestamp FROM window_bought) active)"""


WITH_ROLLING_CUTOFFS = f"WITH {LINES}, {GRID}, {windows()}"
WITH_CALENDAR_CUTOFFS = f"WITH {LINES}, {CALENDAR}, {windows()}"

OFFLINE_AND_SERVING = f"""
SELECT 'offline' AS store, customer_id, event_timestamp AS rfm_ts, {format_each("{0}", RFM_COLUMNS)},
       CASE WHEN frequency > 0 THEN event_timestamp END AS behavior_ts,
       {format_each("{0}", BEHAVIOR_COLUMNS)}
FROM stored
UNION ALL
SELECT 'online', customer_id, a.event_timestamp, {format_each("a.{0}", RFM_COLUMNS)},
       b.event_timestamp, {format_each("b.{0}", BEHAVIOR_COLUMNS)}
FROM (SELECT DISTINCT ON (customer_id) * FROM stored ORDER BY event_timestamp DESC) a
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM stored WHERE frequency > 0
           ORDER BY event_timestamp DESC) b USING (customer_id)"""
"""Offline and serving rows, selected from a ``stored`` table with the schema of ``features``."""

TRAIN_TEST_SPLIT = """
sides AS (
    SELECT *, CASE WHEN event_timestamp = max(event_timestamp) OVER () THEN 'test' ELSE 'train' END
                  AS split_name
    FROM spine)"""

EVENTS = """
browsing AS (
    SELECT DISTINCT * FROM telemetry WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL)"""

AS_OF = "s.event_timestamp <= r.event_timestamp"
PUBLISHED = f"{AS_OF} AND s.created_timestamp <= r.event_timestamp"
NEWEST_FIRST = "ORDER BY s.event_timestamp DESC, s.created_timestamp DESC"
HAS_JOIN_KEYS = "r.customer_id IS NOT NULL AND r.event_timestamp IS NOT NULL"


def asof_join_sql(
    view: str,
    alias: str,
    condition: str = AS_OF,
    join_key: str = "customer_id",
    frame: str = "entity_requests",
) -> str:
    """Return an as-of join from ``frame`` (``r``) to the latest match in ``view`` (``s``)."""
    return f"""
LEFT JOIN (SELECT r.request_id, s.* FROM {frame} r JOIN {view} s ON s.{join_key} = r.{join_key} AND {condition}
           QUALIFY row_number() OVER (PARTITION BY r.request_id {NEWEST_FIRST}) = 1) {alias}
       ON {alias}.request_id = r.request_id"""


def join_customer_views(frame: str = "entity_requests") -> str:
    """Return ``frame`` (``r``) as-of joined to the RFM (``a``) and behaviour (``b``) views."""
    rfm_join = asof_join_sql("rfm_snapshots", "a", frame=frame)
    behavior_join = asof_join_sql("behavior_snapshots", "b", frame=frame)
    return f"{frame} r {rfm_join} {behavior_join}"


def select_latest(view: str, keys: str, condition: str = "true") -> str:
    """Return a subquery for the latest row of ``view`` per ``keys`` that meets ``condition``."""
    return f"""(SELECT * FROM {view} s WHERE {condition}
                QUALIFY row_number() OVER (PARTITION BY {keys} {NEWEST_FIRST}) = 1)"""


def deduplicate_view(view: str) -> str:
    """Return a subquery that drops superseded and duplicate rows from a customer view."""
    return select_latest(view, "customer_id, event_timestamp")


FILLED_FEATURES = format_each(
    f"coalesce({number('{0}::DOUBLE')}, 0) AS {{0}}", FEATURE_COLUMNS
)

LATEST_CUSTOMERS = """(
    SELECT DISTINCT customer_id AS request_id, customer_id, event_timestamp FROM rfm_snapshots
    WHERE event_timestamp = (SELECT max(event_timestamp) FROM rfm_snapshots))"""

LOG_LOSS = """avg(-ln(greatest(
    CASE WHEN purchased = 1 THEN purchase_probability ELSE 1 - purchase_probability END, 1e-15)))"""


def rank_auc(table: str, group_cols: str, score_col: str) -> str:
    """Return a query for class counts and ROC AUC per group, computed from mean ranks."""
    return f"""
SELECT {group_cols}, count(*) FILTER (purchased = 1) AS n_positive,
       count(*) FILTER (purchased = 0) AS n_negative,
       (sum(mean_rank) FILTER (purchased = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col})
                + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS mean_rank
      FROM {table})
GROUP BY {group_cols}"""


def tree_scores(id_cols: str) -> str:
    """Return CTEs that build ``scored`` from ``inputs`` by traversing ``tree_nodes``.

    Requires WITH RECURSIVE.
    """
    feature_value = f"CASE n.feature {format_each('WHEN {0!r} THEN i.{0}', FEATURE_COLUMNS, ' ')} END"
    return f"""
walk AS (
    SELECT {id_cols}, node_id, 0 AS steps, node_id AS root_id FROM inputs, tree_nodes WHERE is_root
    UNION ALL
    SELECT {id_cols}, CASE WHEN {feature_value} < {number("n.threshold")} THEN n.yes_id ELSE n.no_id END,
           steps + 1, root_id
    FROM walk JOIN tree_nodes n USING (node_id) JOIN inputs i USING ({id_cols})
    WHERE n.feature IS NOT NULL AND steps < 4),
log_odds AS (
    SELECT {id_cols}, sum(leaf_value ORDER BY root_id) AS total
    FROM walk JOIN tree_nodes USING (node_id)
    WHERE feature IS NULL AND isfinite(leaf_value) GROUP BY ALL),
scored AS (
    SELECT inputs.*, 1 / (1 + exp(-coalesce(total, 0))) AS purchase_probability,
           (purchase_probability > 0.5)::BIGINT AS purchase_predicted
    FROM inputs LEFT JOIN log_odds USING ({id_cols}))"""
