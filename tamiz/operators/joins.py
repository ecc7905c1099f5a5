"""Joins to lookup tables with few rows per key, robust to lookup size and key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tamiz.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tamiz.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.tamiz.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 128 << 20, HOT_KEY_ROWS_SETTING: 2_000_000}

_FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using null-safe equality.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The lookup is materialized and its size
    estimated; if it is already materialized, pass its ``estimate_memory_bytes`` result as ``size``.
    A small lookup is broadcast to avoid shuffling ``rows``. A large one falls back to
    ``salted_join``, which also receives ``base``.
    """
    if size is None:
        lookup = materialize(lookup)
        size = estimate_memory_bytes(lookup)
    if fits_broadcast(rows, size):
        return _null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, base)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    base: DataFrame | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Run a null-safe, salted shuffle join, for lookups known to grow with the input.

    Each hot key in ``rows`` is spread across several tasks, and only the lookup rows for those keys
    are replicated. When chaining lookups, pass the original input as ``base`` to detect hot keys
    without recomputing earlier joins. If the lookup is a materialized aggregate of ``rows``, pass
    the name of its row count column as ``counted`` to skip that scan entirely.
    """
    # Align key types so that both sides produce the same hashes.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    count_source = lookup if counted else rows if base is None else base
    hot_keys = broadcast_if_small(
        materialize(_find_hot_keys(count_source, keys, counted))
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = df.withColumn("_hot", F.xxhash64(*keys)).join(hot_keys, "_hot", "left")
        return tagged.withColumn("_salt", salt).drop("_hot", "_ways")

    # Derive the salt from the input partition ID, so that it is stable across task retries
    # regardless of row order.
    salted_rows = add_salt(
        rows.withColumn("_salt", F.spark_partition_id()), F.col("_salt") % num_salts
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small. Does not handle key skew."""
    return F.broadcast(df) if fits_broadcast(df, estimate_memory_bytes(df)) else df


def fits_broadcast(rows: DataFrame, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast limit for the session of ``rows``."""
    return size <= _get_int_setting(rows, BROADCAST_BYTES_SETTING)


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key on or before its ``date_column``.

    ``history`` must have one row per key and date. The window runs over distinct dates only, so
    the work per key is bounded by the number of dates rather than the number of input rows.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, date_column)
    ]
    history_values = history.select(
        *keys, date_column, F.struct(*value_columns).alias("_known")
    )
    query_dates = rows.select(*keys, date_column).distinct()
    date_window = Window.partitionBy(*keys).orderBy(date_column)
    as_of_values = (
        history_values.unionByName(query_dates, allowMissingColumns=True)
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(date_window))
        .filter(F.col("_known").isNull())
        .select(*keys, date_column, "_latest.*")
    )
    return lookup_join(rows, as_of_values, [*keys, date_column])


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the hash table size of ``rows`` in bytes, erring high. Return 0 if empty."""
    size = F.lit(32 + 16 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(rows[field.name].cast("string")), F.lit(0)
            )
    return rows.agg(F.sum(size)).first()[0] or 0


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], counted: str | None
) -> DataFrame:
    """Return the hashes of keys over the per-task row limit and the number of tasks each needs."""
    max_rows_per_task = _get_int_setting(rows, HOT_KEY_ROWS_SETTING)
    if counted:
        rows = rows.filter(F.col(counted) > max_rows_per_task)
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hot"))
        .agg(
            F.ceil(F.sum(counted or F.lit(1)) / max_rows_per_task)
            .cast("int")
            .alias("_ways")
        )
        .filter(F.col("_ways") > 1)
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_twin_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
