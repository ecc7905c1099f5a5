"""Pack short string columns into a single column to reduce shuffle size.

In a shuffled row, each string takes eight bytes for its offset and length and is padded to a
multiple of eight bytes. For names, codes and numbers, this overhead exceeds the data itself and
compresses poorly.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _NULL = "\x1f", "\x1e"
# Packing needs two columns of its own, so skip it when there are fewer string columns than this.
_MIN_STRING_COLUMNS = 4


def shuffle_packed(
    df: DataFrame, keys: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the non-key string columns, apply ``shuffle``, and unpack them.

    ``shuffle`` must be a sort or repartition that uses only ``keys``. The round trip is lossless:
    rows with a string that packing would corrupt fall back to an array.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if len(string_cols) < _MIN_STRING_COLUMNS:
        return shuffle(df)

    other_cols = [name for name in df.columns if name not in string_cols]
    values = [F.coalesce(name, F.lit(_NULL)) for name in string_cols]
    is_unsafe = F.coalesce(
        reduce(or_, (_is_unsafe_to_pack(F.col(name)) for name in string_cols)),
        F.lit(False),
    )
    packed_df = df.select(
        *other_cols,
        F.when(~is_unsafe, F.concat_ws(_SEPARATOR, *values)).alias("_packed"),
        F.when(is_unsafe, F.array(*string_cols)).alias("_apart"),
    )
    parts = F.coalesce(F.split("_packed", _SEPARATOR), "_apart")
    unpacked = {}
    for index, name in enumerate(string_cols):
        part = F.get("_parts", index)
        unpacked[name] = F.when(F.isnotnull("_apart") | (part != _NULL), part)
    return (
        shuffle(packed_df)
        .withColumn("_parts", parts)
        .withColumns(unpacked)
        .select(df.columns)
    )


def _is_unsafe_to_pack(text: Column) -> Column:
    """Check for the separator, the null sentinel, or invalid UTF-8 that ``split`` would replace."""
    return text.contains(_SEPARATOR) | (text == _NULL) | ~F.is_valid_utf8(text)
