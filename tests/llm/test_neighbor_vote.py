import numpy as np
import pyarrow as pa
import pytest

from cutline.llm.latent_semantics import term_counts
from cutline.llm.neighbor_vote import KnnScorer
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def sample(seed):
    """Generate a sample text, deliberately corrupted in one of three ways if ``seed`` is odd."""
    words = generate_text(seed, 40 + seed % 90).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:4] * 20),
    ]
    return corrupted_texts[seed % 3] if seed % 2 else " ".join(words)


ROWS = [(doc_id, sample(doc_id)) for doc_id in range(300)] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    labels += [(0, 1), (1, None), (None, 1), (5000, 0), (901, 0), (907, 1)]
    return KnnScorer.fit(
        documents(spark, ROWS), spark.createDataFrame(labels, LABELS_SCHEMA), 150
    )


def test_classifies_held_out_documents_correctly(spark, model):
    scores = collect_sorted_tuples(model.score(documents(spark, ROWS[200:300])))
    assert len(model.labels) == 150
    assert [score < 0.5 for _, score in scores] == [
        doc_id % 2 == 1 for doc_id in range(200, 300)
    ]


def test_scores_match_per_document_brute_force_knn(spark, model):
    def brute_force_score(text):
        vector = model.space.embed(term_counts(pa.array([text], pa.string())))[
            0
        ].astype(float)
        similarities = [float(vector @ example) for example in model.vectors]
        kth_similarity = sorted(similarities)[-model.n_neighbors]
        weights = [
            sim if sim >= kth_similarity and sim > 0 else 0 for sim in similarities
        ]
        return np.average(model.labels, weights=weights if any(weights) else None)

    mixed_rows = [
        (1000 + n, sample(2 * n) + " " + sample(2 * n + 1)[: 30 * n]) for n in range(30)
    ]
    rows = mixed_rows + EDGE_CASE_DOCUMENTS
    scores_df = model.score(documents(spark, rows))
    assert "Exchange" not in get_physical_plan(scores_df)
    assert [row.doc_id for row in scores_df.collect()] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [brute_force_score(t) for _, t in rows]
    )


def test_similarity_weighted_vote_includes_tied_neighbors(model):
    vectors = np.array([[4, 0], [2, 1], [2, 2], [1, 0]], np.float32)
    scorer = KnnScorer(model.space, vectors, np.array([1.0, 0, 0, 1]), n_neighbors=2)
    assert scorer.vote(np.array([[1, 0], [0, 1]], np.float32)).tolist() == [4 / 8, 0]


def test_empty_labels_and_documents(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    model = KnnScorer.fit(documents(spark, []), empty_labels_df)
    assert collect_sorted_tuples(
        model.score(documents(spark, [(1, "text"), (2, None)]))
    ) == [(1, 0.5), (2, 0.5)]
    assert model.score(documents(spark, [])).count() == 0
