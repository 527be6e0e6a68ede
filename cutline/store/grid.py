"""Window configuration and cutoffs used to compute a store's snapshots."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cutline.config import WindowConfig
from cutline.files import CommitLog
from cutline.operators.cutoffs import RollingCutoffs, time_span


@dataclass(frozen=True)
class SnapshotGrid:
    """A store's snapshot schedule.

    Persisted with the store so that ranges, labels and models use the original schedule instead
    of deriving one from the current transaction log.
    """

    windows: WindowConfig
    first: datetime
    count: int

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str) -> Self | None:
        """Return the store's grid, or None if its views were not built from a transaction log."""
        record = _journal(spark, store_dir).latest()
        if record is None:
            return None
        first_cutoff = datetime.fromisoformat(record["first"])
        return cls(WindowConfig(**record["windows"]), first_cutoff, record["count"])

    def save(self, spark: SparkSession, store_dir: str) -> None:
        """Save this grid if it differs from the stored one."""
        if self != self.load(spark, store_dir):
            _journal(spark, store_dir).append(
                asdict(self) | {"first": self.first.isoformat()}
            )

    def labelled_by(self, transactions_df: DataFrame) -> RollingCutoffs:
        """Return the cutoffs whose label horizon is covered by the transaction log."""
        covered_cutoffs = RollingCutoffs.within(
            time_span(transactions_df, "invoice_ts"), self.windows, self.first
        )
        return replace(covered_cutoffs, count=min(covered_cutoffs.count, self.count))


def resolve_windows(
    grid: SnapshotGrid | None, requested: WindowConfig | None
) -> WindowConfig:
    """Return the grid's window config, falling back to ``requested`` and then the defaults.

    Raises ``ValueError`` if ``requested`` conflicts with the grid.
    """
    if grid and requested and requested != grid.windows:
        raise ValueError(f"the store was computed with {grid.windows}, not {requested}")
    return grid.windows if grid else requested or WindowConfig()


def _journal(spark: SparkSession, store_dir: str) -> CommitLog:
    return CommitLog(spark, f"{store_dir}/_grid")
