"""Loading exported files from a data lake into the stored raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from staysight.plans.storage import materialize_table, remove_own, stage
from staysight.sources.schemas import RAW_SCHEMAS
from staysight.sources.tables import lake_ingest, read_raw, table_path

LAKE_TABLES = ("hosts", "listings", "bookings")


def load_lake(spark: SparkSession, lake_dir: str, fmt: str, target_dir: str) -> None:
    """Replace the raw tables under ``target_dir`` by the files in ``lake_dir/<table>``.

    All files are read and checked before the first table is replaced, so a malformed value or
    an unknown header leaves the stored tables as they were.
    """
    staged = {name: stage(lake_ingest(spark, f"{lake_dir}/{name}", fmt, RAW_SCHEMAS[name]), f"lake-{name}")
              for name in LAKE_TABLES}
    for name, (rows, path) in staged.items():
        materialize_table(rows, table_path(target_dir, name))
        remove_own(spark, path)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """What each column of a table holds: filled and distinct values, lowest and highest as text.

    Values are counted as pairs of a column's position and a text, so tasks hold one short pair for each
    different value.  Distinct counts of several columns in one ``agg`` would hold a whole row for each.
    """
    texts = F.array(*(F.col(c).cast("string") for c in table.columns))
    values = table.select(F.posexplode(texts).alias("position", "value")).groupBy("position", "value").agg(F.count("*").alias("rows"))

    def summary(position: int, field: StructField) -> Column:
        own = F.col("position") == position
        rows, value = F.when(own, F.col("rows")), F.when(own, F.col("value"))
        typed = value.cast(field.dataType)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.coalesce(F.sum(rows), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNotNull(), rows)), F.lit(0)).alias("filled"), F.count(value).alias("distinct_values"),
            F.min(typed).cast("string").alias("min_value"), F.max(typed).cast("string").alias("max_value"))

    columns = F.array(*(summary(*field) for field in enumerate(table.schema.fields)))
    return values.agg(columns.alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def lake_report(spark: SparkSession, target_dir: str) -> DataFrame:
    """``column_report`` of all raw tables stored under ``target_dir``."""
    hosts, listings, bookings = (column_report(read_raw(spark, target_dir, name), name) for name in LAKE_TABLES)
    return hosts.union(listings).union(bookings)
