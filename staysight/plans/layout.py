"""Storing the bookings overview so that filters on a month, a city or a listing each skip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERED = ["booking_date", "city", "listing_id"]
BITS = 5  # each column is divided into up to 2 ** BITS ranges of about equal rows
TEXT_BYTES = 7  # bytes of a text that its place in the order is taken from; more do not fit a bigint


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that grows with the column's values; texts count by their first bytes."""
    kind = df.schema[name].dataType.typeName()
    if kind == "date":
        return F.unix_date(name)
    if kind != "string":
        return F.col(name).cast("bigint")
    start = F.substring(F.encode(name, "UTF-8"), 1, TEXT_BYTES)
    return F.conv(F.rpad(F.hex(start), 2 * TEXT_BYTES, "0"), 16, 10).cast("bigint")


def along_curve(df: DataFrame, columns: list[str]) -> Column:
    """Place of a row on a space-filling curve through ``columns``: rows close on it are alike in all of them.

    Each column is cut at quantiles (approximate, one pass for all columns), so that frequent
    values do not crowd one part of the curve, and the bits of the ranges are interleaved.  NULLs come first.
    """
    numbers = {name: _as_number(df, name) for name in columns}
    shares = [k / 2 ** BITS for k in range(1, 2 ** BITS)]
    cuts = df.agg(*(F.percentile_approx(number, shares).alias(name) for name, number in numbers.items())).first()
    bits = []
    for place, (name, number) in enumerate(numbers.items()):
        above = [F.when(number > cut, 1).otherwise(0) for cut in sorted(set(cuts[name] or []))]
        rank = reduce(Column.__add__, above, F.lit(0))
        bits += [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(columns) + place) for bit in range(BITS)]
    return reduce(Column.bitwiseOR, bits)


def store_along_curve(df: DataFrame, path: str, columns: list[str], files: int) -> None:
    """Store ``df`` in at most ``files`` files of about equal size, ordered along a curve through ``columns``."""
    df.withColumn("_place", along_curve(df, columns)).repartitionByRange(files, "_place", *columns, F.xxhash64(*df.columns)) \
        .sortWithinPartitions(*columns).drop("_place").write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)


def stored_ranges(stored: DataFrame) -> DataFrame:
    """One row per file of a stored overview: its rows, and the least and greatest date, city and listing."""
    names = {"booking_date": "date", "city": "city", "listing_id": "listing_id"}
    ends = {"first": F.min, "last": F.max}
    # grouped by city first: extremes of texts need sorted rows, and so only a row per file and city is sorted
    cities = stored.groupBy(F.col("_metadata.file_path").alias("file"), "city").agg(
        F.count("*").alias("row_count"), *(of(column).alias(f"{end}_{column}") for column in names if column != "city" for end, of in ends.items()))
    files = cities.groupBy("file").agg(F.sum("row_count").alias("row_count"), *(
        of("city" if column == "city" else f"{end}_{column}").alias(f"{end}_{name}") for column, name in names.items() for end, of in ends.items()))
    # one row per file, so a single task may number them
    return files.withColumn("file_no", F.row_number().over(Window.orderBy("file"))).select("file_no", *files.columns[1:])
