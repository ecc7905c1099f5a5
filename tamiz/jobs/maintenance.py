"""Maintenance jobs that compact small files and close stages left open by killed runs."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.errors import VerificationError
from tamiz.operators.ordered import add_row_numbers
from tamiz.schema import LOG_COLUMNS, RUN_LOG
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse, collect_distinct_days
from tamiz.warehouse.run_log import FAILED, STARTED
from tamiz.warehouse.sales import rows_and_revenue

TARGET_FILE_BYTES = 128 << 20


def compact_sales(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact daily partitions that have multiple files under a quarter of ``target_bytes``.

    Each is repartitioned by id hash into evenly sized files close to the target size. Old files are
    removed only after the row count and revenue are verified. Other partitions are not read.
    """
    warehouse.provision()
    size = F.col("bytes")
    num_files = F.greatest(F.round(size / target_bytes), F.lit(1)).cast("int")
    compaction_plan = (
        warehouse.sales_files()
        .groupBy("fecha")
        .agg(
            F.count_if(size < target_bytes / 4).alias("small"),
            F.sum(size).alias("bytes"),
        )
        .filter(F.col("small") > 1)
        .select("fecha", num_files.alias("files"))
    )
    with scratch_scope(warehouse.spark):
        compaction_plan = materialize(compaction_plan)
        if not (days := collect_distinct_days(compaction_plan, "fecha")):
            return
        sales = warehouse.sales(days)
        num_partitions = max(
            compaction_plan.agg(F.sum(F.col("files") - 1)).first()[0],
            warehouse.spark.sparkContext.defaultParallelism,
        )
        # The plan has at most one row per date, so it is small enough to broadcast.
        repartitioned = sales.join(F.broadcast(compaction_plan), "fecha").repartition(
            num_partitions, "fecha", F.pmod(F.xxhash64("id"), F.col("files"))
        )
        with warehouse.replacing_days(days, repartitioned, as_dealt=True) as written:
            actual = rows_and_revenue(written)
            expected = rows_and_revenue(sales)
            if actual != expected:
                raise VerificationError(
                    f"wrote rows and revenue {actual}, not {expected}"
                )


def close_abandoned_stages(warehouse: Warehouse, alive: Collection[str] = ()) -> None:
    """Log a failure for each stage whose latest status is ``STARTED``, skipping ``alive`` runs."""
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        stages = materialize(_find_unfinished_stages(warehouse.table(RUN_LOG), alive))
        if stages.isEmpty():
            return
        values = {
            "status": FAILED,
            "records_processed": 0,
            "records_rejected": 0,
            "error_message": "abandoned: the stage started and never ended",
            "completed_at": None,
            "duration_seconds": None,
        }
        failure_cols = {
            name: F.lit(value).cast(LOG_COLUMNS[name]) for name, value in values.items()
        }
        numbered = add_row_numbers(
            stages, "start_id", "id", after=warehouse.last_id(RUN_LOG)
        )
        warehouse.append(RUN_LOG, numbered.withColumns(failure_cols))


def _find_unfinished_stages(run_log: DataFrame, alive: Collection[str]) -> DataFrame:
    return (
        run_log.filter(~F.col("execution_id").isin(list(alive)))
        .groupBy("execution_id", "stage")
        .agg(
            F.max("id").alias("start_id"),
            F.max_by("status", "id").alias("status"),
            F.max_by("started_at", "id").alias("started_at"),
        )
        .filter(F.col("status") == STARTED)
    )
