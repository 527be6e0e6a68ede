"""Mix the sources of a corpus to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. A cumulative sum of these
counts, starting at a random offset per source, assigns each document an interval, and the document
is emitted once per integer in that interval. Its copy count is therefore the expected count,
rounded up or down. Because documents are sorted by size, a source's sampled word count differs from
its target by less than its longest document. Uses only built-in Spark functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from cutline.llm.columns import (
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    unique_column_name,
)
from cutline.llm.joins import join_on_keys
from cutline.llm.prefix_sums import with_prefix_sum
from cutline.session import staged

# Expected copy counts are fixed-point, in units of 1 / COPY_SCALE, so sums are order-independent.
COPY_SCALE = 2**24
N_SALTS = 256

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightsFn:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = [
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightsFn:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return sources.withColumn("weight", lit(list(weights))[rank % len(weights)])

    return add_weights


def _sampling_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "content": xxhash64("source", text_or_empty())}


@dataclass(frozen=True)
class SourceMixer:
    """Resamples documents to match per-``source`` weights. Sizes are in words.

    A null text has size 0, and a null source or id is treated as a regular value. A source with no
    words or no weight gets target 0 and no copies. Rows with the same id, source and text are
    sampled as one document and get the same copy count. Ties in size are broken by a hash, so the
    result depends only on the rows and the seed. Texts are never truncated, and empty input
    produces empty output.

    Attributes:
        weights: each source's share of the budget, from ``named_weights`` or ``cyclic_weights``.
        budget: the output size, as a multiple of the corpus size.
        max_repeats: the maximum number of copies of a document. Any budget that a source cannot
            fill under this cap is redistributed to the other sources by weight.
    """

    weights: WeightsFn
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row."""
        return (
            self._draw(docs)
            .withColumn("row", explode(sequence(lit(1), "n_rows")))
            .select("doc_id", "source", "size", "source_size", "target", "copies")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, emitting each row once per copy with all its columns."""
        copies_col = unique_column_name(docs, "_copies")
        sampled = self._draw(docs).where(col("copies") > 0)
        sampled = sampled.select(*_sampling_key(), col("copies").alias(copies_col))
        return (
            join_on_keys(docs, sampled, _sampling_key(), "inner")
            .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
            .drop(copies_col)
        )

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add a ``target`` word count to each row of ``source`` and ``source_size``.

        Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that the
        first k are saturated gives a candidate level of words per unit weight for the rest, and the
        true level is the maximum candidate. Runs in a single task, over one row per source.
        """
        weight = greatest(col("weight").cast("double"), lit(0.0))
        capacity = when(weight > 0, col("source_size") * self.max_repeats).otherwise(0)
        saturation_order = Window.orderBy(try_divide(capacity, weight), "source")
        full_window = saturation_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def sum_preceding(value: Column) -> Column:
            preceding_window = saturation_order.rowsBetween(
                Window.unboundedPreceding, -1
            )
            return coalesce(F.sum(value).over(preceding_window), lit(0))

        remaining_words = F.sum("source_size").over(
            full_window
        ) * self.budget - sum_preceding(capacity)
        remaining_weight = F.sum(weight).over(full_window) - sum_preceding(weight)
        return (
            self.weights(sources)
            .withColumn("level", try_divide(remaining_words, remaining_weight))
            .withColumn(
                "target", least(capacity, weight * F.max("level").over(full_window))
            )
            .select("source", "source_size", "target")
        )

    def _draw(self, docs: DataFrame) -> DataFrame:
        """Materialize one row per distinct document, with its sampled number of ``copies``."""
        key_cols = [expr.alias(name) for name, expr in _sampling_key().items()]
        sizes = docs.select(
            *key_cols,
            "source",
            count_matches(text_or_empty(), WORD_PATTERN).alias("size")
        )
        deduped = staged(
            sizes.groupBy(sizes.columns).agg(count("*").alias("n_rows")), "mix-sizes"
        )
        source_size = F.sum(col("size") * col("n_rows")).alias("source_size")
        targets = staged(
            self.targets(deduped.groupBy("source").agg(source_size)), "mix-targets"
        )

        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        tiebreaker = xxhash64(lit(self.seed), "doc_id", "content")
        with_targets = join_on_keys(
            deduped, targets, {"source": col("source")}, "inner"
        ).withColumns(
            {
                "expected": F.round(sampling_rate * COPY_SCALE).cast("long"),
                "size_band": floor(4 * log1p("size")),
                "salt": pmod(tiebreaker, lit(N_SALTS)),
                "lot": tiebreaker,
            }
        )
        sort_cols = ["size_band", "size", "salt", "lot"]
        prefix_sums = with_prefix_sum(
            with_targets, "expected", ["source"], sort_cols, "before"
        )

        start = col("before") + pmod(
            xxhash64(lit(self.seed), "source"), lit(COPY_SCALE)
        )
        n_copies = floor((start % COPY_SCALE + col("expected")) / COPY_SCALE)
        copy_counts = prefix_sums.select(
            *deduped.columns, "source_size", "target", n_copies.alias("copies")
        )
        return staged(copy_counts, "mix-draw")
