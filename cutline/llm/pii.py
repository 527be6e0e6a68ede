"""Format-preserving pseudonymization of personally identifiable information (PII).

A card number maps to another valid card number, a date to another valid date, and so on. The
mapping is a keyed permutation, so it is consistent across documents and collision-free, without a
lookup table or a shuffle. Only built-in Spark functions are used.

The key appears as a literal in the query plan. If plans are logged, redact it with
``spark.sql.redaction.string.regex``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cutline.llm.columns import bind_once, find_all, unique_column_name
from cutline.llm.feistel import FeistelCipher
from cutline.llm.pii_formats import FORMATS, PiiFormat

# Do not match inside a word or a longer sequence of dot- or hyphen-separated numbers.
_START_BOUNDARY = r"(?<![\p{L}\d_])(?<!\d[.-])"
_END_BOUNDARY = r"(?![\p{L}\d_]|[.-]\d)"


def replace_pii(
    text: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return a struct of the rewritten ``text`` and the PII ``kinds`` replaced, in match order."""
    pattern = (
        _START_BOUNDARY
        + "(?:"
        + "|".join(f"(?:{fmt.pattern})" for fmt in formats)
        + ")"
        + _END_BOUNDARY
    )

    def replace_match(value: Column) -> Column:
        replacements = [
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                struct(
                    fmt.replace(value, partial(cipher.permute, tweak=fmt.kind)).alias(
                        "pseudonym"
                    ),
                    lit(fmt.kind).alias("kind"),
                ),
            )
            for fmt in formats
        ]
        return struct(value.alias("value"), coalesce(*replacements).alias("new"))

    def build_result(matches: Column) -> Column:
        values = transform(
            matches, lambda m: coalesce(m["new"]["pseudonym"], m["value"])
        )
        gaps = split(text, pattern)
        segments = zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value))
        replaced = F.filter(
            matches["new"], lambda entry: entry["pseudonym"].isNotNull()
        )
        return struct(
            when(size(matches) > 0, array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            coalesce(replaced["kind"], array()).alias("kinds"),
        )

    may_have_pii = text.rlike("|".join(dict.fromkeys(fmt.clue for fmt in formats)))
    return bind_once(
        transform(when(may_have_pii, find_all(text, pattern)), replace_match),
        build_result,
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and list the kinds replaced in ``pii_kinds``.

    Matches that fail validation, such as 30 February or a card number with a wrong check digit, are
    left unchanged. Null and empty texts are also unchanged and get an empty list. Rows are
    processed independently, so duplicates remain identical and empty input produces empty output.
    Text length is always preserved. An existing ``pii_kinds`` column is overwritten, and all other
    columns pass through.
    """
    result_col = unique_column_name(docs, "_rewritten")
    return (
        docs.withColumn(
            result_col, replace_pii(col("text"), FeistelCipher(key), formats)
        )
        .withColumns(
            {"text": col(result_col)["text"], "pii_kinds": col(result_col)["kinds"]}
        )
        .drop(result_col)
    )


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Restore the original ``text``, given the key that was passed to ``pseudonymize``."""
    restored = replace_pii(col("text"), FeistelCipher(key).inverse(), formats)
    return docs.withColumn("text", restored["text"])
