import re
from collections import Counter
from random import Random

import pytest

from cutline.llm.quality_rules import QualityRule, filter_by_quality, quality_report
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    generate_text,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "<b>\t", "\n"]
    repetitive_rows = [
        (n, "".join(rng.choices(fragments, [9, 3, 2, 1, 1], k=n))) for n in range(120)
    ]
    rows = repetitive_rows + EDGE_CASE_DOCUMENTS + [(999, "again " * 50_000)]
    report_df = quality_report(documents(spark, rows)).select(*COUNT_COLUMNS)
    assert to_sorted_tuples(report_df.collect()) == to_sorted_tuples(
        brute_force_counts(*row) for row in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(1, 120)
    failing_text_by_rule = {
        "words": generate_text(2, 19),
        "repeat_word_share": clean_text + " " + clean_text.replace("\n", " "),
        "mean_word_length": clean_text + " " + "x" * 2000,
        "symbols_per_word": clean_text + " " + "#" * 13,
        "capital_share": re.sub(r"\w{4,}", lambda match: match[0].upper(), clean_text),
        "stop_word_share": re.sub(r"\b(the|of|and)\b", "", clean_text),
        "dup_line_share": clean_text.replace("\n", " ") + "\nsame" * 6,
        "words_per_line": "\n".join(dict.fromkeys(generate_text(3, 50).split())),
    }
    report_df = quality_report(
        documents(spark, list(enumerate([clean_text, *failing_text_by_rule.values()])))
    )
    results = [
        row[1:]
        for row in collect_sorted_tuples(
            report_df, "doc_id", "kept", "base_failed", "broken_rules"
        )
    ]
    base_rules = ("words", "repeat_word_share")
    assert results == [
        (True, False, []),
        *[(False, name in base_rules, [name]) for name in failing_text_by_rule],
    ]


def test_thresholds_are_inclusive(spark):
    repeated_text = generate_text(4, 15)
    rows = [
        (1, generate_text(5, 20)),
        (2, f"{repeated_text} {generate_text(6, 70)} {repeated_text}"),
        (3, generate_text(7, 29) + " ###"),
    ]
    assert collect_sorted_tuples(
        filter_by_quality(documents(spark, rows)), "doc_id"
    ) == [(1,), (2,), (3,)]


def test_custom_rules_replace_defaults_but_keep_base_rules(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 10)),
            (2, generate_text(2, 30).upper()),
            (3, generate_text(3, 90)),
        ],
    )
    assert collect_sorted_tuples(
        filter_by_quality(docs_df, [QualityRule("words", high=50)]), "doc_id"
    ) == [(2,)]
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("charm", low=1)


def test_filter_preserves_columns_and_duplicates_without_shuffle_or_python_udf(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        -(2**63),
        906,
        907,
        907,
        907,
    ]
    assert not re.search("Exchange|EvalPython", get_physical_plan(filtered_df))


def test_empty_table(spark):
    assert quality_report(documents(spark, [])).count() == 0
