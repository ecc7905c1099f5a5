"""JDBC access to the sales, quarantine and log tables of a relational database."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import VerificationError
from tamiz.operators.dedup import subtract_earliest
from tamiz.operators.ordered import add_row_numbers
from tamiz.schema import (
    CORE_COLUMNS,
    DEFAULTS,
    NOT_NULL_FIELDS,
    QUARANTINE,
    REASON,
    ROW_ORDER,
    SALES,
    TEXT_LIMITS,
)
from tamiz.scratch import materialize, new_scratch_path

logger = logging.getLogger(__name__)

# Session settings under this prefix, such as ``user`` and ``password``, become JDBC options.
OPTION_PREFIX = "spark.tamiz.jdbc."

# SQLSTATE codes reported by Derby, MySQL, PostgreSQL and SQL Server.
_TABLE_NOT_FOUND_STATES = {"42X05", "42Y07", "42S02", "42P01", "S0002"}
_DUPLICATE_KEY_STATES = {"23505", "23000"}
# The unbounded text type for dialects that do not call it ``text``.
_LONG_TEXT_TYPES = {"derby": "clob", "mariadb": "longtext", "mysql": "longtext"}


@dataclass(frozen=True)
class SalesDatabase:
    """A JDBC client for the sales database, with batch size and concurrency limits.

    ``names`` maps warehouse table names to database table names where they differ.
    ``options`` holds extra Spark JDBC options, such as ``user`` and ``password``. Each transaction
    inserts at most ``batch_size`` rows, and at most ``connections`` are open at a time.
    """

    url: str = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    connections: int = 8

    def reload(self, sales: DataFrame) -> int:
        """Truncate the sales table, creating it if needed, and ``append`` the given sales."""
        self.create(sales.sparkSession, SALES)
        self._execute(sales.sparkSession, f"TRUNCATE TABLE {self._name(SALES)}")
        return self.append(SALES, sales)

    def add_rejects(self, rejects: DataFrame, execution_id: str) -> int:
        """Append a run's quarantine rows with the next ids, skipping rows it already inserted."""
        spark = rejects.sparkSession
        self.create(spark, QUARANTINE)
        existing = self.read(spark, QUARANTINE).filter(
            F.col("execution_id") == execution_id
        )
        rejects = rejects.withColumnRenamed("id", ROW_ORDER)
        if not existing.isEmpty():
            rejects = subtract_earliest(
                rejects, existing, ["raw_data", REASON], ROW_ORDER
            )
        (max_id,) = self.aggregate(spark, QUARANTINE, "MAX(id)")
        return self.append(
            QUARANTINE, add_row_numbers(rejects, ROW_ORDER, "id", max_id or 0)
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Insert rows with unique ids, verify the table's row count and return the number added.

        Spark commits once per task, so each batch runs in its own task, and the tasks run in
        waves of ``connections``. A failed batch is rolled back and its error is raised.
        """
        spark = df.sparkSession
        df = materialize(df.select(*CORE_COLUMNS[table]))
        count = df.count()
        rows_per_wave = self.batch_size * self.connections
        (before,) = self.aggregate(spark, table, "COUNT(*)")

        path = new_scratch_path(spark, "waves")
        numbered = add_row_numbers(df, "id", "number", after=-1)
        waves = numbered.withColumn("wave", F.expr(f"number div {rows_per_wave}"))
        waves.repartition("wave").write.partitionBy("wave").parquet(path)
        for wave in range(-(-count // rows_per_wave)):
            self._insert(
                table, spark.read.schema(numbered.schema).parquet(f"{path}/wave={wave}")
            )

        (after,) = self.aggregate(spark, table, "COUNT(*)")
        if after != before + count:
            raise VerificationError(
                f"{self._name(table)} holds {after} rows, not {before + count}"
            )
        return count

    def create(self, spark: SparkSession, table: str) -> None:
        """Create a table if it does not exist. Other errors, such as a failed login, propagate."""
        try:
            self._execute(spark, f"SELECT 1 FROM {self._name(table)} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _TABLE_NOT_FOUND_STATES.isdisjoint(_sql_states(error)):
                raise
            self._execute(
                spark, f"CREATE TABLE {self._name(table)} ({self._definition(table)})"
            )

    def read(self, spark: SparkSession, table: str = SALES) -> DataFrame:
        """Read a table in parallel, partitioned by id range, and cast to the warehouse schema."""
        min_id, max_id = self.aggregate(spark, table, "MIN(id)", "MAX(id)")
        reader = self._reader(spark).options(
            dbtable=self._name(table),
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
            fetchsize=self.batch_size,
        )
        columns = CORE_COLUMNS[table].items()
        return reader.load().select(
            [F.col(name).cast(dtype).alias(name) for name, dtype in columns]
        )

    def aggregate(self, spark: SparkSession, table: str, *aggregates: str) -> tuple:
        """Push SQL aggregates over a table down to the database and return their values."""
        select_list = ", ".join(
            f"{expr} AS figure{i}" for i, expr in enumerate(aggregates)
        )
        query = f"SELECT {select_list} FROM {self._name(table)}"
        return tuple(self._reader(spark).option("query", query).load().first())

    def _insert(self, table: str, wave_df: DataFrame) -> None:
        """Insert one wave of batches, retrying only the missing rows on a duplicate key error.

        If an executor is lost just after committing, its task retry violates the primary key.
        """
        spark = wave_df.sparkSession
        target = self._reader(spark).option("dbtable", self._name(table)).load()
        target_names = {name.lower(): name for name in target.columns}
        partition_id = F.expr(f"int(number div {self.batch_size} % {self.connections})")

        def write_batches(df: DataFrame) -> None:
            batches = df.repartitionById(self.connections, partition_id).drop("number")
            writer = batches.withColumnsRenamed(target_names).write.options(
                batchsize=self.batch_size
            )
            writer.jdbc(self.url, self._name(table), "append", self._options(spark))

        try:
            write_batches(wave_df)
        except Py4JJavaError as error:
            if _DUPLICATE_KEY_STATES.isdisjoint(_sql_states(error)):
                raise
            logger.warning(
                "%s has some of these rows already; adding the rest", self._name(table)
            )
            in_range = F.col("id").between(
                *wave_df.agg(F.min("id"), F.max("id")).first()
            )
            write_batches(
                materialize(
                    wave_df.join(target.filter(in_range).select("id"), "id", "anti")
                )
            )

    def _name(self, table: str) -> str:
        return self.names.get(table, table)

    def _options(self, spark: SparkSession) -> dict[str, str]:
        session_options = {
            name.removeprefix(OPTION_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(OPTION_PREFIX)
        }
        return {**session_options, **self.options}

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(**self._options(spark))
            .option("url", self.url)
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Run a statement over plain JDBC, since Spark's writer cannot declare a primary key."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self._options(spark).items():
            properties.setProperty(name, value)
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.createStatement().execute(statement)

    def _definition(self, table: str) -> str:
        """Build the column DDL. Varchar lengths are doubled as some databases count UTF-16 units."""
        dialect = self.url.split(":")[1]
        max_lengths = {**TEXT_LIMITS, "execution_id": 50}
        columns = []
        for name, dtype in CORE_COLUMNS[table].items():
            # Derby accepts null strings from Spark only in CLOB columns.
            if name in max_lengths and not (dialect == "derby" and name in DEFAULTS):
                dtype = f"varchar({2 * max_lengths[name]})"
            elif dtype == "string":
                dtype = _LONG_TEXT_TYPES.get(dialect, "text")
            columns.append(
                f"{name} {dtype}" + " NOT NULL" * (name in ("id", *NOT_NULL_FIELDS))
            )
        return ", ".join([*columns, "PRIMARY KEY (id)"])


def read_properties(path: str) -> dict[str, str]:
    """Parse ``name=value`` lines from a local file, to keep passwords off the command line."""
    lines = map(str.strip, Path(path).read_text(encoding="utf-8").splitlines())
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, _, value in pairs}


def _sql_states(error: Py4JJavaError) -> Iterator[str]:
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(SparkContext._gateway, cause, "java.sql.SQLException"):
            yield cause.getSQLState()
        cause = cause.getCause()
