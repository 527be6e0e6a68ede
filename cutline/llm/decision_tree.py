"""A binary decision tree classifier, fit on a small dataset and applied without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf that predicts ``verdict``, or a split on ``feature`` at ``threshold``."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    below: Self | None = None
    above: Self | None = None

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_leaf_rows: int,
        priority_features: Sequence[int] = (),
    ) -> Self:
        """Fit a tree using Gini impurity. Split ties go to the first feature, leaf ties to True.

        Splits on ``priority_features`` are exhausted first. When the meaning of other features
        depends on their values, this keeps rare combinations out of unrelated leaves.
        """
        majority_label = bool(2 * labels.sum() >= len(labels))
        if not max_depth or labels.all() or not labels.any():
            return cls(majority_label)

        order = np.argsort(rows.T, axis=1)
        values = np.take_along_axis(rows.T, order, axis=1)
        n_below = np.arange(1, len(rows))
        n_above = n_below[::-1]
        positives_below = np.cumsum(labels[order], axis=1)[:, :-1]
        purity = (
            positives_below**2 / n_below
            + (labels.sum() - positives_below) ** 2 / n_above
        )
        is_valid_split = (values[:, :-1] < values[:, 1:]) & (
            np.minimum(n_below, n_above) >= min_leaf_rows
        )
        if not is_valid_split.any():
            return cls(majority_label)

        if splittable_features := [
            feature for feature in priority_features if is_valid_split[feature].any()
        ]:
            is_valid_split[np.arange(len(is_valid_split)) != splittable_features[0]] = (
                False
            )
        feature, split_index = np.unravel_index(
            np.argmax(purity * is_valid_split), purity.shape
        )
        threshold = values[feature, split_index : split_index + 2].mean()
        is_above = rows[:, feature] > threshold
        below, above = (
            cls.fit(
                rows[mask],
                labels[mask],
                max_depth - 1,
                min_leaf_rows,
                priority_features,
            )
            for mask in (~is_above, is_above)
        )
        return (
            below
            if below == above
            else cls(majority_label, int(feature), threshold, below, above)
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the label for each row."""
        predictions = np.full(len(rows), self.verdict)
        if self.below and len(rows):
            is_above = rows[:, self.feature] > self.threshold
            predictions[~is_above] = self.below.predict(rows[~is_above])
            predictions[is_above] = self.above.predict(rows[is_above])
        return predictions
