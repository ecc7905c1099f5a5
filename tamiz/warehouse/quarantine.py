"""The quarantine table, which stores each run's rejected rows exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.bitmaps import build_bitmap_blocks
from tamiz.operators.dedup import subtract_earliest
from tamiz.operators.ordered import add_row_numbers
from tamiz.schema import QUARANTINE, REASON, ROW_ORDER
from tamiz.scratch import materialize
from tamiz.warehouse.catalog import LAST_ID, Warehouse
from tamiz.warehouse.run_log import Run


def quarantine(
    warehouse: Warehouse, rejects: DataFrame, run: Run, blocks: DataFrame | None = None
) -> None:
    """Append ``rejects`` with the next sequential ids, ordered by ``row_order`` if present.

    Rows written by an earlier attempt of the same run are skipped, even after a partial write. A
    known first attempt uses the last id cached in the table properties to avoid a table scan.
    ``blocks`` are optional precomputed bitmap blocks for ``add_row_numbers``.
    """
    if ROW_ORDER not in rejects.columns:
        rejects = materialize(
            rejects.withColumn(ROW_ORDER, F.monotonically_increasing_id())
        )

    last_id = run.first_attempt and warehouse.note(QUARANTINE, LAST_ID)
    if not last_id:
        existing = warehouse.table(QUARANTINE)
        is_same_run = F.col("execution_id") == run.execution_id
        last_id, is_retry = existing.agg(F.max("id"), F.bool_or(is_same_run)).first()
        if is_retry:
            key_cols = ["raw_data", REASON]
            rejects = subtract_earliest(
                rejects, existing.filter(is_same_run), key_cols, ROW_ORDER
            )
            blocks = None
    last_id = int(last_id or 0)

    if blocks is None:
        blocks = materialize(build_bitmap_blocks(rejects, ROW_ORDER))
    new_row_count = blocks.agg(F.sum("count")).first()[0] or 0
    if new_row_count:
        audit_cols = {
            "execution_id": F.lit(run.execution_id),
            "rejected_at": F.lit(run.clock),
        }
        numbered = add_row_numbers(rejects, ROW_ORDER, "id", last_id, blocks)
        warehouse.append(QUARANTINE, numbered.withColumns(audit_cols))
    warehouse.set_note(QUARANTINE, LAST_ID, last_id + new_row_count)
