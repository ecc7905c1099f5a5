"""A streaming file source, and the ``foreachBatch`` runner that passes its batches to a job."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.schema import RUN_LOG, to_ddl
from tamiz.scratch import scratch_scope
from tamiz.sources.text_lines import TEXT_OPTIONS, tag_lines
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.run_log import Run

ARRIVAL_DAY = "arrived_on"

# By default Spark ignores files with a timestamp over a week older than the newest it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Inbox:
    """A file source that reads from ``folder`` and tracks stream progress in ``checkpoint``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the stream keeps running. Otherwise
    it processes the available files and stops, which suits scheduled jobs.
    """

    folder: str
    checkpoint: str
    every: str | None = None

    def read_parquet(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        """Read the folder's Parquet files as a stream with the given schema."""
        return (
            spark.readStream.options(**_MAX_FILE_AGE_OPTIONS)
            .schema(to_ddl(schema))
            .parquet(self.folder)
        )

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read the folder's text files as a stream of tagged lines."""
        return tag_lines(
            spark.readStream.options(**_MAX_FILE_AGE_OPTIONS, **TEXT_OPTIONS).text(
                self.folder
            )
        )

    def start(
        self,
        warehouse: Warehouse,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Run], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch, with a run id that is stable across retries.

        Each batch id is saved as a table property before processing, to detect first attempts.
        """
        stream_id = sha256(self.checkpoint.encode()).hexdigest()[:8]

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_first_attempt = warehouse.note(RUN_LOG, f"batch.{stream_id}") == str(
                batch_id - 1
            )
            warehouse.set_note(RUN_LOG, f"batch.{stream_id}", batch_id)
            with scratch_scope(stream.sparkSession):
                process_batch(
                    batch_df,
                    Run(f"{stream_id}-{batch_id}", first_attempt=is_first_attempt),
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()


def append_batch(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    run: Run,
    date_col: str | None = None,
) -> None:
    """Append a batch to a table partitioned by ``date_col``, or by arrival date if it is omitted.

    The table is read only on a retry, to skip rows written by an earlier attempt.
    """
    if not run.first_attempt and warehouse.has(table):
        warehouse.spark.catalog.recoverPartitions(warehouse.qualified(table))
        existing = warehouse.table(table).filter(
            F.col("execution_id") == run.execution_id
        )
        df = df.exceptAll(existing.select(df.columns))
    if date_col is None:
        date_col = ARRIVAL_DAY
        df = df.withColumn(date_col, F.lit(run.clock.date()))
    warehouse.append(
        table, df.withColumn("execution_id", F.lit(run.execution_id)), date_col
    )
