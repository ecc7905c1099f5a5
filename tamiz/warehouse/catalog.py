"""A database of managed Parquet tables, with crash-safe write operations.

Stored rows are only ever deleted through Spark's own table commands. A warehouse supports only one
writer at a time.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import TamizError, VerificationError
from tamiz.operators.packing import shuffle_packed
from tamiz.reports.standard import VIEWS
from tamiz.schema import CORE_COLUMNS, SALES, SALES_COLUMNS, to_ddl
from tamiz.session import defaulting
from tamiz.storage import Folder

# The table property that may cache a table's maximum id. Every append invalidates it.
LAST_ID = "lastId"

_NEXT, _OLD = "__next", "__old"
_PATCH_TABLE = f"{SALES}__patch"
_COMPLETE = "complete"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_PARTITION_COLUMNS = {SALES: "fecha", SALES + _NEXT: "fecha", _PATCH_TABLE: "fecha"}


class Warehouse:
    """The tables of one catalog database. The sales table is partitioned by date, ``fecha``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def provision(self, reset: bool = False) -> None:
        """Recover from interrupted writes, then create any missing tables and views.

        Existing tables keep their rows unless ``reset`` is set.
        """
        location_clause = (
            f" LOCATION {_quote_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}{location_clause}"
        )
        self._recover()
        if reset:
            for name in CORE_COLUMNS:
                self._drop(name)
        existing = self._names("TABLES")
        for name in CORE_COLUMNS.keys() - existing:
            self.create(name, CORE_COLUMNS[name], _PARTITION_COLUMNS.get(name))
        for name in VIEWS.keys() if reset else VIEWS.keys() - existing:
            definition = VIEWS[name].format(sales=self.qualified(SALES))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {definition}"
            )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table or view."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def sales(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the sales table, pruned to the partitions for ``days`` if given."""
        df = self.table(SALES).select(*SALES_COLUMNS)
        return df if days is None else df.filter(day_partition_filter("fecha", days))

    def days(self, name: str = SALES) -> list[date]:
        """List a table's partition dates from the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return [date.fromisoformat(row[0].removeprefix("fecha=")) for row in partitions]

    def sales_files(self) -> DataFrame:
        """Return the ``fecha`` and ``bytes`` of each sales data file without opening it."""
        if not self.days():
            return self.spark.sql(
                "SELECT current_date() AS fecha, bigint(0) AS bytes LIMIT 0"
            )
        files = self.spark.read.format("binaryFile").load(str(self._folder(SALES)))
        return files.select(F.col("fecha").cast("date"), F.col("length").alias("bytes"))

    def note(self, name: str, key: str) -> str | None:
        """Return a table property set by ``set_note``. Replacing a table clears its properties."""
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)}"
        ).collect()
        return dict(properties).get(f"tamiz.{key}") or None

    def set_note(self, name: str, key: str, value: object) -> None:
        """Set the table property ``tamiz.<key>`` in the catalog."""
        assignment = f"{_quote_literal(f'tamiz.{key}')} = {_quote_literal(str(value))}"
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({assignment})"
        )

    def last_id(self, name: str) -> int:
        """Return a table's maximum id, or 0 if it is empty."""
        return self.table(name).agg(F.max("id")).first()[0] or 0

    def inventory(self) -> DataFrame:
        """List each table and view with its type, column count and row count."""
        views = self._names("VIEWS")
        inventory = None
        for name in sorted(self._names("TABLES")):
            table = self.table(name)
            entry = table.agg(
                F.lit(name).alias("object_name"),
                F.lit("view" if name in views else "table").alias("kind"),
                F.lit(len(table.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )
            inventory = entry if inventory is None else inventory.union(entry)
        return inventory

    def create(
        self, name: str, schema: Mapping[str, str], partition_col: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_col)})"
            if partition_col
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({to_ddl(schema)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') {partition_clause}"
        )

    def append(
        self, name: str, df: DataFrame, partition_col: str | None = None
    ) -> None:
        """Append rows to a table, creating it with the given partition column if it is missing."""
        if self.has(name) and self.note(name, LAST_ID):
            self.set_note(name, LAST_ID, "")
        self._insert(name, df, partition_col)

    def put_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``df``, so the write is idempotent."""
        self._insert(name, df, partition_col, overwrite=True)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a whole table. ``df`` may be derived from the table itself."""
        self.prepare(name, df)
        self.promote(name)

    def prepare(
        self, name: str, df: DataFrame, expected_rows: int | None = None
    ) -> DataFrame:
        """Write ``df`` to a staging table and return it, optionally verifying the row count."""
        self._drop(name + _NEXT)
        self._insert(name + _NEXT, df, packed=True)
        staged = self.table(name + _NEXT)
        if (
            expected_rows is not None
            and (actual_rows := staged.count()) != expected_rows
        ):
            raise VerificationError(
                f"{name} would hold {actual_rows} rows, not {expected_rows}"
            )
        return staged

    def promote(self, name: str) -> None:
        """Swap in the staging table with two renames, so old and new rows never mix."""
        if self.has(name):
            self._rename(name, name + _OLD)
        self._rename(name + _NEXT, name)
        self._drop(name + _OLD)

    def discard_prepared(self) -> None:
        """Drop all staging tables that interrupted jobs prepared but never promoted."""
        for name in self._names("TABLES"):
            if name.endswith(_NEXT):
                self._drop(name)

    def drop_days(self, days: Collection[date]) -> None:
        """Drop the sales partitions for ``days`` without reading them."""
        self._alter_days(SALES, "DROP IF EXISTS", ", ", days)

    def replace_days(self, days: Collection[date], sales: DataFrame) -> None:
        """Overwrite the partitions for ``days`` with ``sales``, leaving the others unchanged."""
        if days:
            with self.replacing_days(days, sales):
                pass

    @contextmanager
    def replacing_days(
        self, days: Collection[date], sales: DataFrame, as_dealt: bool = False
    ) -> Iterator[DataFrame]:
        """Like ``replace_days``, but yield the staged rows first; an exception aborts the commit.

        The rows are written once, to a patch table. Once it is marked complete, its partitions
        are moved into the sales table, a step that can be resumed if interrupted. ``as_dealt``
        skips rebalancing, so the existing partitioning of ``sales`` determines the file layout.
        """
        if self.has(_PATCH_TABLE):
            raise TamizError(
                "another rewrite is under way or was stopped; provision() finishes it"
            )
        self._insert(_PATCH_TABLE, sales.select(*SALES_COLUMNS), as_dealt=as_dealt)
        self._add_days(_PATCH_TABLE, days)
        yield self.table(_PATCH_TABLE)
        self.set_note(_PATCH_TABLE, _COMPLETE, True)
        self._apply_patch()

    def _apply_patch(self) -> None:
        """Commit the patch. An empty folder deletes its day; a missing one was already moved."""
        patch_dir = self._folder(_PATCH_TABLE)
        sales_dir = self._folder(SALES)
        days = self.days(_PATCH_TABLE)
        pending_days = {day for day in days if patch_dir.exists(f"fecha={day}")}
        empty_days = {day for day in pending_days if patch_dir.is_empty(f"fecha={day}")}
        self.drop_days(pending_days)
        for day in pending_days - empty_days:
            patch_dir.move(f"fecha={day}", sales_dir)
        self._add_days(SALES, set(days) - empty_days)
        self._drop(_PATCH_TABLE)

    def _add_days(self, name: str, days: Collection[date]) -> None:
        self._alter_days(name, "ADD IF NOT EXISTS", " ", days)

    def _alter_days(
        self, name: str, action: str, separator: str, days: Collection[date]
    ) -> None:
        if specs := separator.join(f"PARTITION (fecha = '{day}')" for day in days):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} {action} {specs}")

    def _folder(self, name: str) -> Folder:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return Folder(self.spark, {row[0]: row[1] for row in details}["Location"])

    def _recover(self) -> None:
        existing = self._names("TABLES")
        for name in (
            table.removesuffix(_OLD) for table in existing if table.endswith(_OLD)
        ):
            if name not in existing:
                self._rename(name + _NEXT, name)
            self._drop(name + _OLD)
        if _PATCH_TABLE in existing and self.note(_PATCH_TABLE, _COMPLETE):
            # A crash may have left an old partition folder behind without its catalog entry.
            self._add_days(SALES, self.days(_PATCH_TABLE))
            self._apply_patch()
        elif _PATCH_TABLE in existing:
            self._drop(_PATCH_TABLE)

    def _insert(
        self,
        name: str,
        df: DataFrame,
        partition_col: str | None = None,
        overwrite: bool = False,
        as_dealt: bool = False,
        packed: bool = False,
    ) -> None:
        partition_col = partition_col or _PARTITION_COLUMNS.get(name)
        if partition_col and not as_dealt:
            # Rebalance to produce well-sized files and split skewed partitions.
            rebalance = methodcaller("hint", "rebalance", partition_col)
            df = (
                shuffle_packed(df, [partition_col], rebalance)
                if packed
                else rebalance(df)
            )
        self.create(name, dict(df.dtypes), partition_col)
        target = self.qualified(name)
        # A few rows can span hundreds of output files, so a task's byte size understates its work.
        min_partition_size = "16k" if partition_col else "1m"
        with defaulting(
            df.sparkSession, _MIN_PARTITION_SIZE_SETTING, min_partition_size
        ):
            df.select(*self.spark.table(target).columns).write.insertInto(
                target, overwrite
            )

    def _names(self, object_type: str) -> set[str]:
        rows = self.spark.sql(
            f"SHOW {object_type} IN {_quote_identifier(self.database)}"
        ).collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}"
        )

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")


def collect_distinct_days(df: DataFrame, *date_cols: Column | str) -> list[date]:
    """Collect the sorted distinct dates in ``date_cols``. The date range bounds the result size."""
    days = df.select(F.explode(F.array(*date_cols))).distinct().dropna()
    return sorted(row[0] for row in days.collect())


def day_partition_filter(date_col: str, days: Collection[date]) -> Column:
    """Build a partition-pruning predicate that checks whether ``date_col`` is in ``days``."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return (
        F.expr(f"{_quote_identifier(date_col)} IN ({literals})")
        if days
        else F.lit(False)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
