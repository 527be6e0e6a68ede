import html
import re

import pytest

import corpus_pipeline
from cutline.llm import queries, queries_sql
from cutline.llm.queries import read_table
from cutline.session import staged
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm.corpora import (
    ITEMS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    SOURCED_DOCUMENTS_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
)


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "benchmark_overlap", "archived_pages"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.pseudonymized_documents,
        queries.pseudo_likelihood_scores,
        queries.near_duplicate_classes,
        queries.source_mix,
        queries.tokenized_documents,
    ],
)
def test_query_returns_every_document_once(spark, small_dir, query):
    expected_ids = collect_sorted_tuples(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert collect_sorted_tuples(query(spark, small_dir), "doc_id") == expected_ids


def test_quality_scores_are_accurate_on_held_out_labels(spark, medium_dir):
    scores_df = queries.score_quality(spark, medium_dir).where("held_out")
    labels_df = read_table(spark, medium_dir, "labels")
    labeled_predictions = collect_sorted_tuples(
        scores_df.join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        predictions = [
            predicted for quality, predicted in labeled_predictions if quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_extract_main_texts_returns_article_text(spark, medium_dir):
    def extract_article_text(page_html):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page_html)[0]
        )
        return "\n".join(
            filter(
                None,
                [" ".join(html.unescape(fragment).split()) for fragment in fragments],
            )
        )

    pages = collect_sorted_tuples(
        read_table(spark, medium_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (*page[:2], extract_article_text(page[2]), len(extract_article_text(page[2])))
        for page in pages
    ]
    assert (
        collect_sorted_tuples(queries.extract_main_texts(spark, medium_dir)) == expected
    )


def test_each_pipeline_stage_returns_expected_documents(spark, folder):
    clean_docs = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(10)]
    question = generate_text(50, 30)
    spam = "buy | now " * 50
    near_duplicate = replace_random_words(clean_docs[3][1], 1, 1)
    contaminated = generate_text(22, 90) + question
    docs = [
        *clean_docs,
        (20, spam),
        (21, near_duplicate),
        (22, contaminated),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [(*row, "ab"[n % 2] if n % 5 else None) for n, row in enumerate(docs)]
    spark.createDataFrame([(1, question)], ITEMS_SCHEMA).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    stage_dfs = [documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], folder), name))
    _, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, stored_ids = (
        [n for (n,) in collect_sorted_tuples(df, "doc_id")] for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert filtered_ids == [None, -(2**63), *range(10), 21, 22, 906, 907, 907, 907]
    assert deduplicated_ids == [None, -(2**63), *range(10), 22, 906, 907, 907]
    assert decontaminated_ids == [doc_id for doc_id in deduplicated_ids if doc_id != 22]
    copy_counts = collect_sorted_tuples(
        queries.TRAINING_MIX.report(stage_dfs[3]), "doc_id", "copies"
    )
    assert (
        stored_ids
        == mixed_ids
        == [doc_id for doc_id, n in copy_counts for _ in range(n)]
        != decontaminated_ids
    )


def test_pipeline_handles_empty_tables(spark, folder):
    spark.createDataFrame([], SOURCED_DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([], ITEMS_SCHEMA).write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
