"""Detect and remove benchmark contamination in a training corpus.

Benchmark word n-grams are hashed, broadcast and joined against every word position in every
document. Only the matches are shuffled, so a passage shared by millions of documents does not
create a hot key. Uses only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
(``window``) is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cutline.llm.columns import (
    bind_once,
    count_matches,
    find_all,
    text_or_empty,
    unique_column_name,
)
from cutline.llm.joins import join_on_keys
from cutline.operators.reshape import union_by_name
from cutline.session import staged

NGRAM_SIZE = 13
MIN_OVERLAP_RATIO = 0.05
NGRAMS_PER_BROADCAST = 1_000_000

WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
SEPARATOR_PATTERN = r"[^\p{Alnum}\P{ASCII}]*"


def _normalized_words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return find_all(lowered, WORD_PATTERN)


def _document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when they share an id."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}


def benchmark_windows(
    benchmark: DataFrame, window_words: int = NGRAM_SIZE
) -> DataFrame:
    """Return each distinct n-gram (``window``) and its ``item_ids``, from ``item_id`` and ``text``."""
    last_start = greatest(size("words") - (window_words - 1), lit(1))
    return (
        benchmark.select(
            col("item_id").cast("string"), _normalized_words().alias("words")
        )
        .where(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, prefix_length: int
) -> DataFrame:
    """Return one row per occurrence of a benchmark n-gram in a document.

    The hash of the ``prefix_length`` words at a position gives the candidate n-gram lengths. This
    prunes nearly all positions with one lookup, regardless of the number of distinct lengths.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        return xxhash64(
            *[get(words_col, start + offset) for offset in range(prefix_length)]
        )

    lengths_by_prefix = ngrams.select(
        hash_prefix("window", lit(0)).alias("opening"), size("window").alias("length")
    ).distinct()
    key_cols = [expr.alias(name) for name, expr in _document_key().items()]
    return (
        docs.select(*key_cols, _normalized_words().alias("words"))
        # With an inner explode, Spark would infer a non-empty filter and tokenize each text twice.
        .select("*", posexplode_outer("words").alias("start", "word"))
        .withColumn("opening", hash_prefix("words", col("start")))
        .join(broadcast(lengths_by_prefix), "opening")
        .withColumn("passage", F.slice("words", col("start") + 1, "length"))
        .withColumn("hash", xxhash64("passage"))
        .join(broadcast(ngrams.withColumn("hash", xxhash64("window"))), "hash")
        .where(col("passage") == col("window"))
        .select(
            *_document_key(),
            size("words").alias("n_words"),
            sequence("start", col("start") + size("window") - 1).alias("places"),
            "item_ids",
        )
    )


def _positions_to_spans(places: Column) -> Column:
    """Collapse sorted positions into half-open ranges of consecutive values."""
    firsts = F.filter(places, lambda pos, i: ~get(places, i - 1).eqNullSafe(pos - 1))
    lasts = F.filter(places, lambda pos, i: ~get(places, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans``, along with their trailing separators."""

    def join_remaining_tokens(tokens: Column) -> Column:
        segments = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(tokens)),
            lambda start, end: F.slice(tokens, start + 1, end - start),
        )
        return array_join(flatten(segments), "")

    prefix = regexp_extract(text, f"^{SEPARATOR_PATTERN}", 0)
    return concat(
        prefix,
        bind_once(
            find_all(text, WORD_PATTERN + SEPARATOR_PATTERN), join_remaining_tokens
        ),
    )


class Decontaminator:
    """Matches one benchmark's n-grams against any number of corpora.

    A word is matched if it falls within an occurrence of a benchmark n-gram. A document is
    contaminated if it has matches and they cover at least ``min_overlap_ratio`` of its words.
    Benchmarks with more than ``ngrams_per_broadcast`` n-grams are matched in several blocks, which
    does not affect the result.

    Null and empty texts have no words, so such items match nothing and such documents are clean.
    An item with a null id still matches but is omitted from ``item_ids``. Duplicate items count
    once, duplicate documents each get the same result, and a null ``doc_id`` is treated as a
    regular id. Texts are never truncated. An empty benchmark leaves every document clean.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = NGRAM_SIZE,
        min_overlap_ratio: float = MIN_OVERLAP_RATIO,
        ngrams_per_broadcast: int = NGRAMS_PER_BROADCAST,
    ) -> None:
        ngrams = staged(benchmark_windows(benchmark, window_words), "benchmark-windows")
        item_ngram_count = F.sum(greatest(size("item_ids"), lit(1)))
        n_ngrams, min_length = ngrams.agg(
            item_ngram_count, F.min(size("window"))
        ).first()
        n_blocks = math.ceil((n_ngrams or 1) / ngrams_per_broadcast)
        block_id = pmod(F.hash("window"), lit(n_blocks))
        self._blocks = [ngrams.where(block_id == i) for i in range(n_blocks)]
        self._shortest = min_length or window_words
        self._min_hit_share = min_overlap_ratio

    def report(self, docs: DataFrame) -> DataFrame:
        """Return contamination metrics for each input row.

        The columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and
        ``contaminated``. Item ids are strings in ascending order. Each span is a half-open range
        of zero-based word positions.
        """
        joined = join_on_keys(
            docs.select("doc_id", "text"), self._hits(docs), _document_key(), "left"
        )
        return joined.select(
            "doc_id",
            count_matches(text_or_empty(), WORD_PATTERN).alias("n_words"),
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents, preserving all columns."""
        contaminated = self._hits(docs).where("contaminated").select(*_document_key())
        return join_on_keys(docs, contaminated, _document_key(), "anti")

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove every matched word from ``text``, preserving all rows and columns."""
        spans_col = unique_column_name(docs, "_spans")
        matches = self._hits(docs).select(
            *_document_key(), col("spans").alias(spans_col)
        )
        cleaned_text = when(
            isnotnull(spans_col), _remove_spans(col("text"), col(spans_col))
        )
        joined = join_on_keys(docs, matches, _document_key(), "left")
        return joined.withColumn("text", cleaned_text.otherwise(col("text"))).drop(
            spans_col
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Materialize one row per distinct document with at least one match."""

        def union_arrays(col_name: str) -> Column:
            return sort_array(array_distinct(flatten(collect_set(col_name)))).alias(
                col_name
            )

        last, *others = (
            _find_ngram_matches(docs, block, self._shortest) for block in self._blocks
        )
        # Run each block as a separate job so that only one is in memory at a time.
        matches = union_by_name(
            [*(staged(other, "benchmark-occurrences") for other in others), last]
        )
        n_hit = size("places").cast("long")
        doc_matches = (
            matches.groupBy(*_document_key(), "n_words")
            .agg(union_arrays("places"), union_arrays("item_ids"))
            .select(
                *_document_key(),
                n_hit.alias("n_hit"),
                "item_ids",
                bind_once(col("places"), _positions_to_spans).alias("spans"),
                (n_hit / col("n_words") >= self._min_hit_share).alias("contaminated"),
            )
        )
        return staged(doc_matches, "benchmark-hits")
