"""DuckDB SQL equivalents of the queries in ``modelling`` that do not train a model."""

from cutline.queries.common_sql import (
    HAS_JOIN_KEYS,
    FEATURE_COLUMNS,
    FILLED_FEATURES,
    LATEST_CUSTOMERS,
    LOG_LOSS,
    WITH_ROLLING_CUTOFFS,
    TRAIN_TEST_SPLIT,
    format_each,
    join_customer_views,
    rank_auc,
    tree_scores,
)

TRAINING_SET = f"""{WITH_ROLLING_CUTOFFS}
SELECT r.customer_id, r.event_timestamp, purchased, {format_each("{0}", FEATURE_COLUMNS)}
FROM spine r
ASOF LEFT JOIN rfm a ON a.customer_id = r.customer_id AND r.event_timestamp >= a.event_timestamp
ASOF LEFT JOIN behavior b
  ON b.customer_id = r.customer_id AND r.event_timestamp >= b.event_timestamp"""

SPLIT_BALANCE = f"""{WITH_ROLLING_CUTOFFS}, {TRAIN_TEST_SPLIT}
SELECT split_name, count(*) AS n_rows, count(DISTINCT event_timestamp) AS n_cutoffs,
       count(DISTINCT customer_id) AS n_customers, min(event_timestamp) AS first_cutoff,
       max(event_timestamp) AS last_cutoff, avg(purchased) AS purchase_rate
FROM sides GROUP BY 1"""

PREPARE_TRAIN_SCORE = f"""{WITH_ROLLING_CUTOFFS}, {TRAIN_TEST_SPLIT},
outputs AS (
    SELECT split_name AS output_name, customer_id, event_timestamp, purchased FROM sides
    UNION ALL SELECT 'rfm', customer_id, event_timestamp, NULL FROM rfm
    UNION ALL SELECT 'behavior', customer_id, event_timestamp, NULL FROM behavior
    UNION ALL SELECT 'predictions', customer_id, event_timestamp, NULL FROM rfm
              WHERE event_timestamp = (SELECT max(event_timestamp) FROM rfm))
SELECT output_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT event_timestamp) AS n_cutoffs, max(event_timestamp) AS last_cutoff,
       sum(purchased)::BIGINT AS n_purchased
FROM outputs GROUP BY 1"""

BATCH_PREDICT_SAVED_MODEL = f"""
WITH RECURSIVE inputs AS (
    SELECT r.customer_id, {FILLED_FEATURES} FROM {join_customer_views(LATEST_CUSTOMERS)}),
{tree_scores("customer_id")}
SELECT customer_id, purchase_probability, purchase_predicted FROM scored"""

# Reads the stored ``examples`` table. A sum of prices can be within floating-point error of a
# split threshold, so features aggregated by another engine may follow a different tree branch.
BACKTEST_METRICS = f"""
WITH RECURSIVE inputs AS (
    SELECT customer_id, event_timestamp, purchased, {FILLED_FEATURES} FROM examples),
{tree_scores("customer_id, event_timestamp")},
areas AS ({rank_auc("scored", "event_timestamp", "purchase_probability")})
SELECT event_timestamp, count(*) AS n_rows, avg(purchased) AS purchase_rate,
       avg((purchase_predicted = purchased)::INT) AS accuracy,
       2 * sum(purchase_predicted * purchased) / greatest(sum(purchase_predicted + purchased), 1)
           AS f1_score,
       {LOG_LOSS} AS log_loss, any_value(roc_auc) AS roc_auc
FROM scored JOIN areas USING (event_timestamp) GROUP BY 1"""

FEATURE_ABLATION = f"""
WITH RECURSIVE variants AS (SELECT unnest({["none", *FEATURE_COLUMNS]}) AS zeroed),
inputs AS (
    SELECT request_id, zeroed, purchased,
           {format_each("CASE zeroed WHEN {0!r} THEN 0 ELSE {0} END AS {0}", FEATURE_COLUMNS)}
    FROM variants, (SELECT r.request_id, purchased, {FILLED_FEATURES} FROM {join_customer_views()}
                    WHERE {HAS_JOIN_KEYS} AND purchased IN (0, 1))),
{tree_scores("request_id, zeroed")},
intact AS (SELECT request_id, purchase_predicted AS before FROM scored WHERE zeroed = 'none')
SELECT zeroed, count(request_id) AS n_rows,
       {LOG_LOSS} FILTER (request_id IS NOT NULL) AS log_loss,
       avg(purchase_probability) AS mean_probability,
       count(*) FILTER (purchase_predicted <> before) AS n_flipped
FROM variants LEFT JOIN scored USING (zeroed) LEFT JOIN intact USING (request_id) GROUP BY 1"""
