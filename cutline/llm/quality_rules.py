"""Rule-based quality filtering: threshold rules compiled into a single column expression.

Every metric is computed per document, so the job is a scan and a projection, with no shuffle and
no Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from cutline.llm.columns import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    find_all,
    text_or_empty,
)

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
""".split()


def _ratio_metric(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: try_divide(counts[numerator], counts[denominator])


QUALITY_METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio_metric("word_chars", "n_words"),
    "symbols_per_word": _ratio_metric("n_symbols", "n_words"),
    "capital_share": _ratio_metric("n_capitals", "word_chars"),
    "stop_word_share": _ratio_metric("n_stop_words", "n_words"),
    "repeat_word_share": _ratio_metric("n_repeat_words", "n_words"),
    "dup_line_share": _ratio_metric("n_dup_lines", "n_lines"),
    "words_per_line": _ratio_metric("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the ``QUALITY_METRICS``.

    Texts with fewer than ``from_words`` words pass, because ratios over few words are noisy. A text
    also passes if the ratio's denominator is zero.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(QUALITY_METRICS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text with the given ``text_counts`` violates this rule."""
        value = QUALITY_METRICS[self.measure](counts)
        out_of_range = (value < lit(self.low)) | (value > lit(self.high))
        return (counts["n_words"] >= self.from_words) & coalesce(
            out_of_range, lit(False)
        )


# Reject very short or repetitive text. Always applied in addition to the caller's rules.
BASE_RULES = (QualityRule("words", low=20), QualityRule("repeat_word_share", high=0.3))

DEFAULT_RULES = (
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("capital_share", high=0.3),
    QualityRule("stop_word_share", low=0.04, from_words=60),
    QualityRule("dup_line_share", high=0.6),
    QualityRule("words_per_line", low=2),
)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used to compute the quality metrics."""
    stop_word_variants = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        struct(find_all(text, WORD_PATTERN).alias("words"), lines.alias("lines")),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once.

    Hashing a subset of each n-gram's words rules out most candidates; the rest are compared exactly.
    """

    def partial_hash(start: Column) -> Column:
        return F.hash(*[words[start + offset] for offset in range(0, REPEAT_WINDOW, 2)])

    def ngram_text(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def count_covered(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    duplicate_starts = _find_duplicates(
        _find_duplicates(starts, partial_hash), ngram_text
    )
    return when(
        size(words) > REPEAT_WINDOW,
        bind_once(sort_array(duplicate_starts), count_covered),
    ).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of ``values`` whose ``key`` occurs more than once."""

    def is_duplicate(sorted_pairs: Column, i: Column) -> Column:
        prev_key, current_key, next_key = (
            get(sorted_pairs, i + offset)["key"] for offset in (-1, 0, 1)
        )
        return (current_key == prev_key) | (current_key == next_key)

    def select_duplicates(items: Column, keys: Column) -> Column:
        duplicates = bind_once(
            sort_array(arrays_zip(keys.alias("key"), items.alias("value"))),
            lambda sorted_pairs: F.filter(
                sorted_pairs, lambda _, i: is_duplicate(sorted_pairs, i)
            ),
        )
        all_distinct = size(array_distinct(keys)) == size(keys)
        return when(all_distinct, array()).otherwise(duplicates["value"])

    return bind_once(
        values,
        lambda items: bind_once(
            transform(items, key), partial(select_duplicates, items)
        ),
    )


def compile_rules(text: Column, rules: Sequence[QualityRule] = DEFAULT_RULES) -> Column:
    """Return the ``text_counts`` struct plus ``base_failed``, ``kept`` and ``broken_rules``."""

    def evaluate_rules(counts: Column) -> Column:
        def find_violations(rule_set: Sequence[QualityRule]) -> Column:
            metric_names = [
                when(rule.is_broken(counts), rule.measure) for rule in rule_set
            ]
            return array_compact(array(*metric_names))

        violations = find_violations([*BASE_RULES, *rules])
        return (
            counts.withField("base_failed", size(find_violations(BASE_RULES)) > 0)
            .withField("kept", size(violations) == 0)
            .withField("broken_rules", violations)
        )

    return bind_once(text_counts(text), evaluate_rules)


def quality_report(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, pass/fail flags and out-of-range metrics.

    Null text is treated as empty: its counts are 0 and it fails the minimum word count. Thresholds
    are inclusive. Duplicate rows and null ids get no special handling, and empty input produces an
    empty report. A text of n words takes O(n log n) time, with no limit on length.
    """
    result = compile_rules(text_or_empty(), rules).alias("verdict")
    return docs.select("doc_id", result).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that ``quality_report`` marks as ``kept``, preserving all columns."""
    return docs.where(compile_rules(text_or_empty(), rules)["kept"])
