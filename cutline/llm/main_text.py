"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The approach follows Kohlschütter et al. (WSDM 2010), using the word counts and link densities of
a block and its neighbours, and adds structural features from the markup.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, xxhash64

from cutline.llm.arrays import split_batches
from cutline.llm.block_features import FEATURES, block_features
from cutline.llm.decision_tree import Tree
from cutline.llm.html_blocks import extract_text_blocks
from cutline.llm.page_layouts import generate_labelled_pages
from cutline.session import ship_library

MAX_DEPTH = 12
MIN_LEAF_BLOCKS = 10
PAGE_TYPE_FEATURE_INDICES = tuple(
    map(FEATURES.index, ["article_side", "is_flat", "is_with_headline"])
)


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the blocks classified as content, in page order, one per line.

    Null or empty HTML, or a page without content, yields an empty string. There is no limit on page
    length or nesting depth, and unclosed or unmatched tags are tolerated. Rows are processed
    independently, so null ids and URLs pass through, duplicates are preserved and empty input
    produces empty output.
    """

    tree: Tree

    @classmethod
    def pretrained(cls) -> Self:
        """Return an extractor trained on the built-in set of common page layouts."""
        return cls.from_examples(generate_labelled_pages())

    @classmethod
    def fit(cls, labelled_pages: DataFrame, max_pages: int = 1000) -> Self:
        """Train on up to ``max_pages`` rows of ``html`` and ground-truth ``text``, sampled by hash."""
        pages = labelled_pages.select("html", "text").dropna()
        return cls.from_examples(
            pages.orderBy(xxhash64("html", "text")).take(max_pages)
        )

    @classmethod
    def from_examples(cls, examples: Iterable[tuple[str, str]]) -> Self:
        """Train on (HTML, main text) pairs, labelling blocks that equal a line of the text as content."""
        features, labels = [block_features([])], []
        for html, text in examples:
            blocks, lines = extract_text_blocks(html), set(text.split("\n"))
            features.append(block_features(blocks))
            labels += [block.text in lines for block in blocks]
        training_data = np.vstack(features), np.array(labels, bool)
        return cls(
            Tree.fit(
                *training_data, MAX_DEPTH, MIN_LEAF_BLOCKS, PAGE_TYPE_FEATURE_INDICES
            )
        )

    def texts(self, pages: Iterable[str | None]) -> list[str]:
        """Return the main text of each HTML string."""
        blocks = [extract_text_blocks(html or "") for html in pages]
        predictions = iter(
            self.tree.predict(np.vstack([*map(block_features, [[], *blocks])]))
        )
        return [
            "\n".join(block.text for block in page if next(predictions))
            for page in blocks
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and the extracted ``text`` for each row, without a shuffle."""

        def extract_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "text"):
                texts = pa.array(
                    self.texts(chunk["text"].to_pylist()), chunk["text"].type
                )
                yield chunk.drop_columns("text").append_column("text", texts)

        ship_library(pages.sparkSession)
        raw_pages = pages.select(
            "page_id", "url", make_valid_utf8("html").alias("text")
        )
        return raw_pages.mapInArrow(extract_partition, raw_pages.schema)
