"""Track the completed steps of a long-running job so that a restart can skip them."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from cutline.files import CommitLog

logger = logging.getLogger(__name__)


class StepTracker:
    """Tracks the completed steps of the job that writes to ``job_dir``.

    A step stays complete until its inputs change. Each completion has an ID; a downstream step
    that includes this ID in its inputs is rerun whenever the upstream step is.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._spark = spark
        self._job_dir = job_dir

    def completion(self, name: str) -> str | None:
        """Return the step's latest completion ID, or None if the step is incomplete."""
        return (self._journal(name).latest() or {}).get("completion")

    def run(
        self,
        name: str,
        inputs: Any,
        action: Callable[[], object],
        *,
        again: bool = False,
    ) -> str:
        """Run ``action`` unless the step is complete for ``inputs``; return the completion ID."""
        commit_log = self._journal(name)
        inputs = json.loads(json.dumps(inputs, default=repr))
        last_commit = commit_log.latest() or {}
        if (
            last_commit.get("completion")
            and last_commit["inputs"] == inputs
            and not again
        ):
            logger.info("step %s is already finished", name)
            return last_commit["completion"]
        if last_commit.get("completion"):
            # Invalidate the step first so that partially overwritten output is not treated as complete.
            commit_log.append({"inputs": inputs, "completion": None})
        action()
        completion_id = uuid.uuid4().hex
        commit_log.append({"inputs": inputs, "completion": completion_id})
        return completion_id

    def _journal(self, name: str) -> CommitLog:
        return CommitLog(self._spark, f"{self._job_dir}/_steps/{name}")
