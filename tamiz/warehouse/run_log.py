"""Run metadata and audit logging for pipeline stages."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from itertools import count
from uuid import uuid4

from pyspark.sql import functions as F

from tamiz.schema import LOG_COLUMNS, RUN_LOG
from tamiz.warehouse.catalog import Warehouse

logger = logging.getLogger(__name__)

EXTRACT = "EXTRACT"
TRANSFORM = "TRANSFORM"
LOAD = "LOAD"
STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"


@dataclass(frozen=True)
class Run:
    """The execution id and timestamp attached to a run's output. Reuse the id to retry a run.

    ``first_attempt`` asserts that nothing was written under the id yet, so writers skip the check.
    """

    execution_id: str = field(default_factory=lambda: uuid4().hex[:8])
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    first_attempt: bool = False


@dataclass
class Stage:
    """One row of the run log."""

    stage: str
    started_at: datetime
    status: str = STARTED
    records_processed: int = 0
    records_rejected: int = 0
    error_message: str | None = None
    completed_at: datetime | None = None
    duration_seconds: float | None = None


class RunLog:
    """Times the stages of a run, and appends each to the log when it completes or fails.

    With ``log_starts``, each stage is also logged when it starts, so a killed run leaves a record.
    """

    def __init__(self, warehouse: Warehouse, run: Run, log_starts: bool = False):
        self.warehouse = warehouse
        self.run = run
        self.log_starts = log_starts
        self.stages: list[Stage] = []
        self._ids = count(warehouse.last_id(RUN_LOG) + 1)

    @contextmanager
    def stage(self, name: str) -> Iterator[Stage]:
        """Log the ``with`` block as a stage. The caller sets the counts; exceptions propagate."""
        stage = Stage(name, datetime.now(UTC))
        self.stages.append(stage)
        start = time.monotonic()
        if self.log_starts:
            self._append(stage)
        try:
            yield stage
        except BaseException as error:
            stage.error_message = f"{type(error).__name__}: {error}"
            try:
                self._end(stage, FAILED, time.monotonic() - start)
            except Exception:
                logger.exception(
                    "run %s failed, and so did logging it", self.run.execution_id
                )
            raise
        self._end(stage, COMPLETED, time.monotonic() - start)

    def _end(self, stage: Stage, status: str, seconds: float) -> None:
        stage.status = status
        stage.duration_seconds = round(seconds, 3)
        stage.completed_at = stage.started_at + timedelta(seconds=seconds)
        logger.info(
            "run %s: %s %s in %.1f s",
            self.run.execution_id,
            stage.stage,
            status,
            seconds,
        )
        self._append(stage)

    def _append(self, stage: Stage) -> None:
        row = {
            "id": next(self._ids),
            "execution_id": self.run.execution_id,
            **asdict(stage),
        }
        values = [
            F.lit(row[name]).cast(dtype).alias(name)
            for name, dtype in LOG_COLUMNS.items()
        ]
        single_row_df = self.warehouse.spark.range(1, numPartitions=1)
        self.warehouse.append(RUN_LOG, single_row_df.select(values))
