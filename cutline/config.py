"""Shared job configuration."""

from dataclasses import dataclass

DECISION_THRESHOLD = 0.5
"""A customer is predicted to buy when the probability is strictly above this threshold."""

ROLLING_DAYS = (7, 30, 90)
"""Trailing window lengths, in days, for rolling aggregates."""


@dataclass(frozen=True)
class WindowConfig:
    """Feature and label windows used to generate training examples.

    At a cutoff ``C``, features use ``[C - window_days, C)`` and the label uses
    ``[C, C + horizon_days)``. Cutoffs are ``step_days`` apart. A day is always 24 hours.
    """

    window_days: int = 90
    horizon_days: int = 30
    step_days: int = 30

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.step_days < 1 or self.horizon_days < 0:
            raise ValueError(
                f"window and step must be positive, horizon not negative: {self}"
            )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters of the boosted-tree purchase classifier.

    Leaf values are not regularized, so ``min_leaf_rows`` prevents a leaf from
    overfitting to a few customers.
    """

    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    seed: int = 42
    min_leaf_rows: int = 20
