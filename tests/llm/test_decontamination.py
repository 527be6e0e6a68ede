import re
from random import Random

import pytest

from cutline.llm.decontamination import Decontaminator
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    ITEMS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    generate_text,
)


def tokenize_normalized(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(doc_id, text, items, ngram_size):
    words = tokenize_normalized(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_normalized(item_text)
        n = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("windows_per_broadcast", [10_000, 20])
def test_report_matches_brute_force(spark, windows_per_broadcast):
    rng = Random(2)

    def make_random_text(n_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    items = [(n, make_random_text(n)) for n in range(2, 12)] + [
        (20, None),
        (21, "?!"),
        (22, "One"),
    ]
    items += [
        (None, generate_text(909, 8)),
        (23, generate_text(906, 20)),
        (23, generate_text(906, 20)),
        (3, generate_text(907, 9)),
    ]
    rows = [(n, make_random_text(n)) for n in range(60)] + EDGE_CASE_DOCUMENTS
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    decontaminator = Decontaminator(benchmark_df, 5, 0.05, windows_per_broadcast)
    report_df = decontaminator.report(documents(spark, rows))
    expected = [brute_force_contamination(*row, items, 5) for row in rows]
    assert to_sorted_tuples(report_df.drop("spans").collect()) == to_sorted_tuples(
        expected
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, no_broadcasts):
    item = generate_text(1, 13)
    partial_item = " ".join(item.split()[:12])
    rows = [
        (1, f"{generate_text(2, 247)} {item}"),
        (2, f"{generate_text(2, 248)} {item}"),
        (3, partial_item),
        (4, None),
    ]
    docs_df = documents(spark, [*rows, rows[1], (2, item), (None, item)])
    clean_df = Decontaminator(
        documents(spark, [(7, item)], ITEMS_SCHEMA)
    ).drop_documents(docs_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [rows[1], *rows[1:]]


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    benchmark_df = documents(
        spark, [(1, "what is two plus two"), (2, "four")], ITEMS_SCHEMA
    )
    rows = [
        (1, "  Quiz: WHAT is two, plus two? Say\tFour!"),
        (2, "Four"),
        (3, "No."),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    decontaminator = Decontaminator(benchmark_df, window_words=4)
    clean_df = decontaminator.remove_spans(docs_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "  Quiz: Say\t"),
        (2, ""),
        *rows[2:],
    ]
    spans = decontaminator.report(docs_df).where("doc_id = 1").first()["spans"]
    assert list(map(tuple, spans)) == [(1, 6), (7, 8)]


def test_empty_tables(spark):
    decontaminator = Decontaminator(documents(spark, [], ITEMS_SCHEMA))
    report_df = decontaminator.report(documents(spark, [(1, "some text")]))
    assert collect_sorted_tuples(report_df) == [(1, 2, 0, [], [], False)]
    assert decontaminator.report(documents(spark, [])).count() == 0
