"""Build the score log by joining stored predictions with observed purchase outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from cutline.config import WindowConfig
from cutline.features.labels import LABEL, horizon_complete, with_next_purchase
from cutline.operators.cleaning import filter_purchases
from cutline.operators.cutoffs import time_span
from cutline.sources.schemas import BOOLEAN, LONG, SCORE_LOG
from cutline.store.keyed import KeyedTable

OUTCOMES = (
    StructType(list(SCORE_LOG)).add("first_run_no", LONG).add("is_corrected", BOOLEAN)
)


def attach_outcomes(
    predictions_df: DataFrame,
    lines: DataFrame,
    output_path: str,
    run_no: int,
    horizon_days: int = WindowConfig.horizon_days,
) -> DataFrame:
    """Upsert outcomes by ``score_id`` into the score log at ``output_path`` and return the log.

    An outcome is the training label, and stays null until the invoice log covers the full horizon:
    labelling only the early buyers would make every recent model appear to underpredict.
    ``first_run_no`` is the run that first set the outcome, and ``is_corrected`` flags labels that a
    late-arriving purchase changed from 0 to 1. A run writes only new or changed rows, never
    modifies a score, and is a no-op if ``run_no`` has already been applied.
    """
    score_log = KeyedTable(
        predictions_df.sparkSession, output_path, OUTCOMES, ["score_id"]
    )
    if score_log.has_applied(run_no):
        return score_log.read()

    is_mature = horizon_complete(time_span(lines, "invoice_ts").last, horizon_days)
    matched_df = with_next_purchase(
        predictions_df, filter_purchases(lines), "_bought_at", horizon_days
    )
    outcome = when(is_mature, isnotnull("_bought_at").cast(LONG))
    existing = col("_stored")
    existing_df = score_log.read().select("score_id", struct("*").alias("_stored"))
    is_corrected = coalesce(
        existing["is_corrected"] | (outcome > existing[LABEL]), lit(False)
    )
    changes_df = (
        matched_df.join(existing_df, "score_id", "left")
        .where(isnull(existing) | (is_mature & ~outcome.eqNullSafe(existing[LABEL])))
        .withColumns(
            {
                LABEL: outcome,
                "first_run_no": coalesce(
                    existing["first_run_no"], when(is_mature, run_no)
                ),
                "is_corrected": is_corrected,
            }
        )
    )
    score_log.upsert(changes_df, run_no)
    return score_log.read()
