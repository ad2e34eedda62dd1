"""Persist a run's task attempts so that a restarted run resumes where it stopped."""

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from wattloom.functions.times import to_naive_utc
from wattloom.sources import files
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STARTED = "started"
DONE = "done"
FAILED = "failed"
RESET = "reset"

MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)


class TaskFailed(RuntimeError):
    """Raised when a task has exhausted its retries."""


class Attempts:
    """Tracks task attempts for the run at ``run_at`` in one small JSON file per task."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_at: datetime,
        retries: int = MAX_RETRIES,
        delay: timedelta = RETRY_DELAY,
    ):
        self._spark = warehouse.spark
        self._folder = warehouse.folder(
            f"operations/task_attempts/run={to_naive_utc(run_at):%Y%m%dT%H%M%S%f}"
        )
        self._retries = retries
        self._delay = delay

    def outcomes(self, task: str) -> list[str]:
        """Return the attempt outcomes and resets for ``task``. An attempt left ``started`` means its process died."""
        return [record["outcome"] for record in self._records(task)]

    def finish(self, task: str, task_fn: Callable[[], object]) -> None:
        """Run ``task_fn`` unless an earlier attempt succeeded, retrying on failure. It must be idempotent.

        Attempts by earlier processes count toward the limit, so a task that crashes its process isn't retried forever.
        """
        last_error = None
        while DONE not in (outcomes := self.outcomes(task)):
            if [*reversed(outcomes), RESET].index(RESET) > self._retries:
                raise TaskFailed(
                    f"gave up on {task} after {self._retries} retries"
                ) from last_error
            if last_error:
                log.warning("%s failed and will be retried: %r", task, last_error)
                time.sleep(self._delay.total_seconds())
            last_error = self._attempt(task, task_fn)

    def reset(self) -> None:
        """Reset the retry count of every unfinished task. Call this after fixing the cause of the failures."""
        for filename in files.list_names(self._spark, self._folder, "*.json"):
            task = filename.removesuffix(".json")
            if DONE not in self.outcomes(task):
                self._store(task, *self._records(task), {"outcome": RESET})

    def _attempt(self, task: str, task_fn: Callable[[], object]) -> Exception | None:
        previous_records = self._records(task)
        self._store(task, *previous_records, {"outcome": STARTED})
        try:
            task_fn()
        except Exception as error:
            self._store(
                task, *previous_records, {"outcome": FAILED, "error": repr(error)}
            )
            return error
        self._store(task, *previous_records, {"outcome": DONE})
        return None

    def _records(self, task: str) -> list[dict]:
        return files.read_metadata(self._spark, f"{self._folder}/{task}.json") or []

    def _store(self, task: str, *records: dict) -> None:
        files.write_metadata(self._spark, f"{self._folder}/{task}.json", records)
