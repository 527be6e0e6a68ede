"""Reports on the score log, where a run is one model version at one cutoff."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, row_number, struct

from cutline.features.labels import LABEL
from cutline.model.matrix import PROBABILITY, predicted_class
from cutline.operators.asof import get_latest_rows
from cutline.operators.cutoffs import CUTOFF

BY_VERSION = ("model_version",)
BY_RUN = ("model_version", CUTOFF)


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate reruns, keeping the latest score for each customer in each run."""
    return get_latest_rows(scores, [*BY_RUN, "customer_id"], ["score_id"])


def prediction_totals() -> list[Column]:
    """Return customer, predicted and expected purchaser counts. Assumes one row per customer."""
    return [
        count("*").alias("n_customers"),
        count_if(predicted_class() == 1).alias("n_predicted"),
        F.sum(PROBABILITY).alias("expected_purchasers"),
    ]


def summarize_runs(scores: DataFrame) -> DataFrame:
    """Compute ``prediction_totals`` for each run."""
    return get_latest_scores(scores).groupBy(*BY_RUN).agg(*prediction_totals())


def top_prospects(scores: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` customers most likely to purchase in each run, with their ``rank_no``.

    Spark also applies the rank limit before the shuffle, so no task receives a whole run.
    """
    rank_window = Window.partitionBy(*BY_RUN).orderBy(desc(PROBABILITY), "customer_id")
    ranked = get_latest_scores(scores).withColumn(
        "rank_no", row_number().over(rank_window)
    )
    return ranked.where(col("rank_no") <= limit).select(
        *BY_RUN, col("rank_no").cast("long"), "customer_id", PROBABILITY
    )


def compare_versions(scores: DataFrame) -> DataFrame:
    """Compare each pair of model versions on the customers and cutoffs that both scored.

    Reruns are deduplicated first, so each customer and cutoff has at most one row per version.
    """
    predictions = get_latest_scores(scores).select(
        "customer_id",
        CUTOFF,
        struct(
            col("model_version").alias("version"),
            col(PROBABILITY).alias("probability"),
            predicted_class().alias("predicted"),
            (predicted_class() == col(LABEL)).cast("int").alias("correct"),
        ).alias("a"),
    )
    a, b = col("a"), col("b")
    return (
        predictions.join(
            predictions.withColumnRenamed("a", "b"), ["customer_id", CUTOFF]
        )
        .where(a["version"] < b["version"])
        .groupBy(a["version"].alias("version_a"), b["version"].alias("version_b"))
        .agg(
            count("*").alias("n_shared"),
            count_if(a["predicted"] != b["predicted"]).alias("n_flipped"),
            avg(F.abs(a["probability"] - b["probability"])).alias("mean_abs_change"),
            avg(a["correct"]).alias("accuracy_a"),
            avg(b["correct"]).alias("accuracy_b"),
        )
    )
