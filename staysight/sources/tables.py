"""Readers for the raw tables.

Every read declares its schema: no inference pass over the data, a stable
column order, and Parquet column pruning / filter pushdown from the first
operator on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField, StructType

from staysight.sources.schemas import RAW_SCHEMAS


# Stands for a quoted empty CSV field while it is read, which would else become NULL; no text holds it.
EMPTY_TEXT = "\uffff"


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "hosts")


def read_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "listings")


def read_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "bookings")


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "booking_landing")


# What a number looks like in an exported file; JSON may write an exponent.
NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def exactly(text: Column, field: StructField) -> Column:
    """``text`` as the field's type; a value that the type cannot hold exactly fails the job."""
    kind = field.dataType
    if isinstance(kind, StringType):
        return text
    value = text.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, (IntegralType, DecimalType)):
        fits &= text.rlike(NUMBER) & value.cast("decimal(38,18)").eqNullSafe(text.try_cast("decimal(38,18)"))
    return F.when(text.isNotNull() & ~F.coalesce(fits, F.lit(False)),
                  F.raise_error(F.concat(F.lit(f"{field.name} cannot hold: "), text))).otherwise(value)


def lake_ingest(spark: SparkSession, path: str, fmt: str, schema: StructType,
                options: dict[str, str] | None = None) -> DataFrame:
    """Typed load of raw files dropped in a data lake folder.

    ``fmt`` is ``csv``, ``json`` or ``parquet``.  CSV and JSON values are read as text and typed
    strictly: a value that does not fit its column, such as 12.345 for an amount with two
    decimals, fails the load rather than being rounded or turned into NULL.  So do malformed
    records and a CSV header that does not name the declared columns in their order.
    CSV texts may hold line breaks; a quote inside a quoted text is doubled, an unquoted empty
    field is NULL and a quoted one is an empty text.
    """
    if fmt not in ("csv", "json"):
        return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    reader = spark.read.schema(text).format(fmt).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.options(header="true", enforceSchema="false", multiLine="true", escape='"',
                                emptyValue=EMPTY_TEXT)
    rows = reader.options(**(options or {})).load(path)
    if fmt == "csv":
        rows = rows.select(*(F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name) for f in schema.fields))
    return rows.select(*(exactly(F.col(f.name), f).alias(f.name) for f in schema.fields))


def read_landing_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing feed as a stream of text lines with the declared schema.

    ``path`` is a folder that receives landed Parquet files, or a single file.
    Files are picked up in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMAS["booking_landing"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)
