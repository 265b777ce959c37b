"""Column names and folds shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(column: str, folds: int) -> Column:
    """A stable fold number, 0 to ``folds`` - 1: CRC-32 of the value as text (null counts as empty)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


# Bytes of a materialized table that are broadcast at most; beyond it Spark picks a join by shuffle.
MAX_BROADCAST_BYTES = 64_000_000


def width(column: StructField) -> Column:
    """Bytes that a value takes, about."""
    value = F.col(f"`{column.name}`")
    if isinstance(column.dataType, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    return F.greatest(F.size(value), F.lit(0)) * 8 + 16 if isinstance(column.dataType, ArrayType) else F.lit(8)


def broadcast_small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcasting if it is measured to be small; pass checkpointed tables only.

    Columns may be numbers, strings, arrays of numbers and structs of a few numbers.
    """
    size = table.agg(F.sum(sum((width(column) for column in table.schema), F.lit(0)))).first()[0] or 0
    return F.broadcast(table) if size <= MAX_BROADCAST_BYTES else table
