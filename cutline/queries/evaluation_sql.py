"""DuckDB reference queries for ``evaluation``."""

from cutline.queries.common_sql import LINES, LOG_LOSS, ahead, rank_auc

_SCORES = """
WITH scores AS (
    SELECT *, purchase_probability AS p, (purchase_probability > 0.5)::BIGINT AS predicted
    FROM score_log WHERE purchase_probability BETWEEN 0 AND 1),
outcomes AS (SELECT * FROM scores WHERE purchased IN (0, 1))"""

_DEDUPLICATE_RERUNS = """
QUALIFY row_number() OVER (PARTITION BY model_version, customer_id, event_timestamp
                           ORDER BY score_id DESC) = 1"""


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


HOLDOUT_METRICS = f"""{_SCORES}
SELECT model_version, event_timestamp, count(*) AS n_rows, avg(purchased) AS purchase_rate,
       avg((predicted = purchased)::INT) AS accuracy,
       {_ratio("2 * sum(predicted * purchased)", "sum(predicted + purchased)")} AS f1_score,
       {LOG_LOSS} AS log_loss
FROM outcomes GROUP BY 1, 2"""

ROC_AUC = f"{_SCORES} {rank_auc('outcomes', 'model_version', 'p')}"

ROC_AUC_PER_RUN = (
    f"{_SCORES} {rank_auc('outcomes', 'model_version, event_timestamp', 'p')}"
)

CLASSIFICATION_REPORT = f"""{_SCORES},
classes AS (
    SELECT model_version, class_name, count(*) FILTER (predicted = y AND purchased = y) AS hits,
           count(*) FILTER (purchased = y) AS n, avg((predicted = purchased)::INT) AS acc,
           {_ratio("hits", "count(*) FILTER (predicted = y)")} AS prec,
           {_ratio("hits", "n")} AS rec,
           {_ratio("2 * prec * rec", "prec + rec")} AS f1
    FROM outcomes, (VALUES (0, 'No Purchase'), (1, 'Purchased')) class_names (y, class_name)
    GROUP BY 1, 2)
SELECT model_version, class_name, prec AS precision_score, rec AS recall_score, f1 AS f1_score,
       n AS support, acc AS accuracy
FROM classes
UNION ALL
SELECT model_version, 'macro avg', avg(prec), avg(rec), avg(f1), sum(n)::BIGINT, max(acc)
FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', sum(prec * n) / sum(n), sum(rec * n) / sum(n),
       sum(f1 * n) / sum(n), sum(n)::BIGINT, max(acc)
FROM classes GROUP BY 1"""

THRESHOLD_SWEEP = f"""{_SCORES}
SELECT model_version, threshold_pct,
       count(*) FILTER (p > threshold_pct / 100 AND purchased = 1) AS tp,
       count(*) FILTER (p > threshold_pct / 100 AND purchased = 0) AS fp,
       count(*) FILTER (p <= threshold_pct / 100 AND purchased = 1) AS fn,
       count(*) FILTER (p <= threshold_pct / 100 AND purchased = 0) AS tn,
       {_ratio("tp", "tp + fp")} AS precision_score, {_ratio("tp", "tp + fn")} AS recall_score,
       {_ratio("2 * tp", "2 * tp + fp + fn")} AS f1_score
FROM outcomes, range(101) thresholds (threshold_pct) GROUP BY 1, 2"""

CALIBRATION_TABLE = f"""{_SCORES}
SELECT model_version, least(floor(10 * p), 9)::BIGINT AS band, count(*) AS n_rows,
       avg(p) AS mean_probability, avg(purchased) AS purchase_rate,
       avg((p - purchased) * (p - purchased)) AS brier_score
FROM outcomes GROUP BY 1, 2"""

DECILE_LIFT = f"""{_SCORES},
ranked AS (
    SELECT *, 10 * (row_number() OVER (by_version ORDER BY p DESC, score_id) - 1)
                  // count(*) OVER by_version + 1 AS decile,
           nullif(avg(purchased) OVER by_version, 0) AS rate,
           nullif(sum(purchased) OVER by_version, 0) AS buyers
    FROM outcomes WINDOW by_version AS (PARTITION BY model_version))
SELECT model_version, decile, count(*) AS n_rows, sum(purchased)::BIGINT AS n_purchased,
       min(p) AS min_probability, avg(purchased) / max(rate) AS lift,
       sum(sum(purchased)) OVER (PARTITION BY model_version ORDER BY decile) / max(buyers)
           AS cumulative_gain
FROM ranked GROUP BY 1, 2"""

MODEL_COMPARISON = f"""{_SCORES}, kept AS (SELECT * FROM outcomes {_DEDUPLICATE_RERUNS})
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_shared,
       count(*) FILTER (a.predicted <> b.predicted) AS n_flipped,
       avg(abs(a.p - b.p)) AS mean_abs_change,
       avg((a.predicted = a.purchased)::INT) AS accuracy_a,
       avg((b.predicted = b.purchased)::INT) AS accuracy_b
FROM kept a JOIN kept b USING (customer_id, event_timestamp)
WHERE a.model_version < b.model_version GROUP BY 1, 2"""

PREDICTION_SUMMARY = f"""{_SCORES}, kept AS (SELECT * FROM scores {_DEDUPLICATE_RERUNS})
SELECT model_version, event_timestamp, count(*) AS n_customers,
       sum(predicted)::BIGINT AS n_predicted, sum(p) AS expected_purchasers
FROM kept GROUP BY 1, 2"""

TOP_PROSPECTS = f"""{_SCORES}, kept AS (SELECT * FROM scores {_DEDUPLICATE_RERUNS})
SELECT model_version, event_timestamp,
       row_number() OVER (PARTITION BY model_version, event_timestamp ORDER BY p DESC, customer_id)
           AS rank_no,
       customer_id, purchase_probability
FROM kept QUALIFY rank_no <= 100"""

ATTACH_OUTCOMES = f"""
WITH {LINES},
ends AS (
    SELECT max(invoice_ts) FILTER (loaded_ts < TIMESTAMP '2023-10-09') AS first_end,
           max(invoice_ts) AS second_end
    FROM lines),
judged AS (
    SELECT s.*, CASE WHEN event_timestamp + INTERVAL 30 DAY <= first_end THEN 1
                     WHEN event_timestamp + INTERVAL 30 DAY <= second_end THEN 2 END AS run_no,
           (SELECT min(loaded_ts) FROM bought b WHERE b.customer_id = s.customer_id
            AND {ahead("b.invoice_ts", "s.event_timestamp")}) AS known_since
    FROM score_log s, ends)
SELECT score_id, model_version, customer_id, event_timestamp, purchase_probability,
       CASE WHEN run_no IS NOT NULL THEN (known_since IS NOT NULL)::BIGINT END AS purchased,
       run_no::BIGINT AS first_run_no,
       coalesce(run_no = 1 AND known_since >= TIMESTAMP '2023-10-09', false) AS is_corrected
FROM judged"""
