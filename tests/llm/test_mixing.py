import math
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit

from cutline.llm.mixing import SourceMixer, cyclic_weights, named_weights
from cutline.llm.prefix_sums import with_prefix_sum
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SOURCED_DOCUMENTS_SCHEMA,
    documents,
    to_sorted_tuples,
)

MIX = SourceMixer(cyclic_weights([3, 1, 2]), budget=1.5, max_repeats=2)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [3, 1, 2][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped = [source for source in sizes if source not in capped_targets]
        budget_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(map(weights.get, uncapped))
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(3)
    sources = rng.choices(
        ["hot", "B", "a", "", "￿", "\U0001f600"], [9, 2, 3, 1, 2, 4], k=900
    )
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), name)
        for n, name in enumerate(sources)
    ]
    rows += [(*row, None) for row in EDGE_CASE_DOCUMENTS] + [(999, None, "wordless")]
    return documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def report(docs):
    return MIX.report(docs).collect()


def test_targets_match_iterative_budget_redistribution(docs, report):
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").encode().split())
    assert len(report) == docs.count()
    assert {row.source: row.source_size for row in report} == dict(sizes)
    assert {row.source: row.target for row in report} == pytest.approx(
        compute_expected_targets(sizes)
    )


def test_copy_counts_round_sampling_rate_and_meet_targets(report):
    for source in {row.source for row in report}:
        source_rows = [row for row in report if row.source == source]
        rate = source_rows[0].target / (source_rows[0].source_size or 1)
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2}
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )


def test_apply_matches_reported_copies_regardless_of_partitioning(
    docs, report, no_broadcasts
):
    mixed_df = MIX.apply(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.copies)]
    assert to_sorted_tuples(
        mixed_df.select("doc_id", "source").collect()
    ) == to_sorted_tuples(expected)


def test_named_weights_with_feasible_and_infeasible_budgets(spark):
    sources_df = spark.createDataFrame(
        [("a", 10), (None, 100), ("c", 50)], ["source", "source_size"]
    )
    weights = named_weights({"a": 1, None: 1})
    assert collect_sorted_tuples(
        SourceMixer(weights, 0.5).targets(sources_df), "target"
    ) == [(0,), (20,), (60,)]
    assert collect_sorted_tuples(
        SourceMixer(weights, 9).targets(sources_df), "target"
    ) == [(0,), (20,), (200,)]


def test_prefix_sums_accumulate_across_levels(spark):
    df = spark.range(300).select("id", lit(None).cast("int").alias("key"))
    df = df.withColumns({"tens": floor(col("id") / 10), "top": floor(col("id") / 100)})
    prefix_sums_df = with_prefix_sum(df, "id", ["key"], ["top", "tens", "id"], "before")
    assert [total for (total,) in collect_sorted_tuples(prefix_sums_df, "before")] == [
        0,
        *accumulate(range(299)),
    ]


def test_empty_table(spark):
    assert MIX.apply(documents(spark, [], SOURCED_DOCUMENTS_SCHEMA)).count() == 0
