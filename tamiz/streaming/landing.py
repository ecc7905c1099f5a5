"""Exactly-once ingestion of CSV files from a drop folder into the landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.operators.joins import lookup_join
from tamiz.scratch import materialize, scratch_scope
from tamiz.sources.deliveries import OK, Deliveries
from tamiz.sources.text_lines import FileNumbering, skipped_file_placeholders
from tamiz.streaming.inbox import ARRIVAL_DAY, Inbox, append_batch
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.run_log import Run

LANDING = "ventas_landing"
LEDGER = "landing_ledger"
DUPLICATE = "repeat"

_LEDGER_COLUMNS = {
    "file_id": "bigint",
    "status": "string",
    "repeat_of": "bigint",
    "records_landed": "bigint",
    "path": "string",
    "cause": "string",
    "digest": "string",
    "unread": "array<string>",
    "execution_id": "string",
    ARRIVAL_DAY: "date",
}


def start_csv_landing(
    warehouse: Warehouse, inbox: Inbox, numbering: FileNumbering
) -> StreamingQuery:
    """Append each new, valid file's records to ``ventas_landing``, and record it in the ledger.

    A byte-identical duplicate of an ingested file is recorded as a ``repeat`` and is not loaded.
    Empty and hidden files, which the file source skips, are recorded as rejected at startup and
    on every batch.
    """

    def find_new_skipped_files(run: Run) -> DataFrame:
        prior_entries = warehouse.table(LEDGER).filter(
            F.col("execution_id") != run.execution_id
        )
        recorded_paths = prior_entries.select(F.explode("unread").alias("path"))
        return skipped_file_placeholders(warehouse.spark, inbox.folder).join(
            recorded_paths, "path", "anti"
        )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        ingest_lines(batch_df.union(find_new_skipped_files(run)), run)

    def ingest_lines(lines: DataFrame, run: Run) -> None:
        deliveries = Deliveries(lines, numbering)
        entries = materialize(_build_ledger_entries(warehouse, deliveries, run))
        accepted_ids = entries.filter(F.col("status") == OK).select("file_id")
        records = lookup_join(
            deliveries.numbered_records(), accepted_ids, ["file_id"], "semi"
        )
        append_batch(warehouse, LANDING, records, run)
        append_batch(warehouse, LEDGER, entries, run)

    warehouse.provision()
    warehouse.create(LEDGER, _LEDGER_COLUMNS, ARRIVAL_DAY)
    with scratch_scope(warehouse.spark):
        startup_run = Run()
        if not (skipped_files := find_new_skipped_files(startup_run)).isEmpty():
            ingest_lines(skipped_files, startup_run)
    return inbox.start(warehouse, inbox.read_lines(warehouse.spark), process_batch)


def _build_ledger_entries(
    warehouse: Warehouse, deliveries: Deliveries, run: Run
) -> DataFrame:
    is_ok = F.col("status") == OK
    digests = deliveries.lines.digests()
    files = materialize(deliveries.files.join(digests, "file_id"), warehouse.spark)

    prior_files = warehouse.table(LEDGER).filter(
        is_ok & (F.col("execution_id") != run.execution_id)
    )
    new_files = files.filter(is_ok).select(
        "digest", "file_id", F.lit(True).alias("is_new")
    )
    valid_files = new_files.union(prior_files.select("digest", "file_id", F.lit(False)))
    first_file_id = F.min_by("file_id", F.struct("is_new", "file_id"))
    originals = valid_files.groupBy("digest").agg(first_file_id.alias("original"))

    is_duplicate = is_ok & (F.col("original") != F.col("file_id"))
    return lookup_join(files, originals, ["digest"], "left").select(
        "file_id",
        F.when(is_duplicate, DUPLICATE).otherwise(F.col("status")).alias("status"),
        F.when(is_duplicate, F.col("original")).alias("repeat_of"),
        F.when(is_ok & ~is_duplicate, F.col("record_count"))
        .otherwise(0)
        .alias("records_landed"),
        "path",
        "cause",
        "digest",
        "unread",
    )
