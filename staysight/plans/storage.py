"""Storing reporting tables as Parquet.

* ``materialize_table`` replaces a table in full.
* ``clustered_write`` lays a table out by booking year and month so that
  period filters read only the matching folders (partition pruning).
* ``replace_months`` rewrites chosen months of a clustered table and drops
  months left without rows; other months are not touched.

Writes that read from their own target first stage the new rows in the
shared work area, which also cuts the lineage of long incremental plans.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staysight.session import scratch_path

CLUSTER_COLUMNS = ["booking_year", "booking_month"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """A stored table exists once its first write is complete, as the commit marker tells."""
    fs, _ = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def complete_tables(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Number and path of the completely written tables ``<prefix>=<number>`` in a folder."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return {}
    found = {status.getPath().getName(): status.getPath().toString() for status in fs.listStatus(folder)}
    return {int(name.split("=")[1]): child for name, child in found.items()
            if name.startswith(f"{prefix}=") and table_exists(spark, child)}


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def materialize_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full: whatever the target held is replaced."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table back, optionally restoring its column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def clustered_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` partitioned by booking_year and booking_month.

    ``overwrite`` replaces the whole table whatever the session's partition
    overwrite mode; ``append`` adds files.

    The rebalance hint lets adaptive execution split a month that holds a large
    share of the rows into several files and merge tiny months, instead of
    funnelling each month through one task.
    """
    writer = df.hint("rebalance", *CLUSTER_COLUMNS).write.mode(mode)
    if mode == "overwrite":
        # a full rewrite: months without rows in ``df`` must go too
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy(*CLUSTER_COLUMNS).parquet(path)


def read_clustered(spark: SparkSession, path: str, columns: list[str] | None = None,
                   schema: StructType | None = None,
                   empty_schema: StructType | None = None) -> DataFrame:
    """Read a clustered table; partition values come back as int columns.

    A partitioned table without rows has no data files to take a schema from;
    it reads as an empty frame of ``empty_schema`` when one is given.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if empty_schema is None or "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        df = spark.createDataFrame([], empty_schema)
    for c in CLUSTER_COLUMNS:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("int"))
    return df.select(*columns) if columns else df


def stage(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    The returned frame no longer depends on its inputs, so it can overwrite
    them, and a lost executor recomputes nothing upstream of this point.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def replace_months(spark: SparkSession, new_rows: DataFrame, path: str,
                   months_to_clear: list[tuple[int, int]] | None = None,
                   already_staged: bool = False) -> None:
    """Replace whole months of the clustered table at ``path``.

    Every (year, month) present in ``new_rows`` is overwritten with exactly
    those rows; each month in ``months_to_clear`` without new rows ends empty.
    (None, None) is the month of the rows without a date.
    Other months are left alone.  ``new_rows`` may read from ``path``: it is
    staged first, unless the caller says it was read from a staging folder.
    """
    if already_staged:
        staged, stage_path = new_rows, None
    else:
        staged, stage_path = stage(new_rows, "replace-months")
    present = {(r[0], r[1]) for r in staged.select(*CLUSTER_COLUMNS).distinct().collect()}
    if present:
        (staged.hint("rebalance", *CLUSTER_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*CLUSTER_COLUMNS).parquet(path))
    emptied = sorted({m for m in (months_to_clear or []) if m not in present}, key=str)
    if emptied:
        _clear_months(spark, path, staged.schema, emptied)
    if stage_path:
        remove_own(spark, stage_path)


def _clear_months(spark: SparkSession, path: str, schema: StructType,
                  months: list[tuple[int, int]]) -> None:
    """Empty the given month partitions with a static partition overwrite."""
    data_fields = [f for f in schema.fields if f.name not in CLUSTER_COLUMNS]
    name = f"staysight_clear_{uuid.uuid4().hex[:10]}"
    empty = f"{name}_empty"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
    spark.sql(f"CREATE TABLE {name} ({cols}, booking_year int, booking_month int) "
              f"USING parquet PARTITIONED BY (booking_year, booking_month) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.createDataFrame([], StructType(data_fields)).createOrReplaceTempView(empty)
        select = ", ".join(f"`{f.name}`" for f in data_fields)
        for year, month in months:
            if year is None:  # a static overwrite cannot name the partition of undated rows
                folder = "/".join(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in CLUSTER_COLUMNS)
                spark.table(empty).write.mode("overwrite").parquet(f"{path}/{folder}")
                continue
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (booking_year={int(year)}, "
                      f"booking_month={int(month)}) SELECT {select} FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


def replace_table(df: DataFrame, path: str, clustered: bool = False) -> None:
    """Overwrite a table with rows that may be derived from the table itself."""
    staged, stage_path = stage(df, "replace-table")
    if clustered:
        clustered_write(staged, path)
    else:
        materialize_table(staged, path)
    remove_own(df.sparkSession, stage_path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a staged or joined frame available to SQL by name, without storing it."""
    df.createOrReplaceTempView(name)
    return df
