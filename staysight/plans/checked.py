"""Publishing a build only if its data are sound.

Each load is built in a folder of its own (``load=<n>``).  Publishing it is one small write, the row counts
in ``published/load=<n>``: readers use the newest load that has them, so all tables change
together, and a refused or stopped load leaves them on the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators.marts import REPORTING_TABLES
from staysight.operators.quality import failed_rows
from staysight.plans.build import full_build, quality_relations
from staysight.plans.storage import complete_tables, read_table

LOG_SCHEMA = "load int, table_name string, broken_checks bigint, published boolean, row_count bigint"


def published_tables(spark: SparkSession, target: str) -> dict[str, str]:
    """Name and path of the published tables; empty before the first sound load."""
    loads = complete_tables(spark, f"{target}/published", "load")
    return {name: f"{target}/load={max(loads)}/{name}" for name in REPORTING_TABLES} if loads else {}


def checked_build(spark: SparkSession, hosts: DataFrame, listings: DataFrame, bookings: DataFrame, target: str,
                  max_share: float) -> DataFrame:
    """Build all reporting tables aside and publish them if no data check breaks.

    A check breaks if more than ``max_share`` of its relation's rows fail it: single bad
    rows are usual, but a column gone wrong as a whole is not.  Returns a row per table with the rows now published.
    """
    number = max(complete_tables(spark, f"{target}/log", "load"), default=0) + 1
    aside = f"{target}/load={number}"
    counts = full_build(spark, hosts, listings, bookings, aside)
    relations = quality_relations(hosts, listings, bookings, read_table(spark, f"{aside}/bookings_overview"))
    broken = failed_rows(relations).where(F.col("failed_rows") > F.col("rows") * max_share).count()
    if not broken:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{target}/published/load={number}")
    loads = complete_tables(spark, f"{target}/published", "load")
    rows = {row["table_name"]: row["row_count"] for row in spark.read.parquet(loads[max(loads)]).collect()} if loads else {}
    report = spark.createDataFrame([(number, name, broken, not broken, rows.get(name, 0)) for name in REPORTING_TABLES], LOG_SCHEMA)
    report.coalesce(1).write.mode("overwrite").parquet(f"{target}/log/load={number}")
    return report
