"""Learning from any number of labelled rows: blocks that hold both labels, and exact ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, key: str, item: str, groups: int, name: str) -> DataFrame:
    """``rows`` dealt to ``groups`` by a hash of ``key``: (group, ``name``) with the sorted array of ``item``."""
    return rows.groupBy(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(groups)).alias("group")) \
        .agg(F.sort_array(F.collect_list(item)).alias(name))


def opposed(rows: DataFrame, key: str, item: str, size: int) -> DataFrame:
    """Blocks of about ``size`` rows labelled 0 and as many labelled 1: arrays ``zeros`` and ``ones`` of ``item``.

    ``rows`` has a ``label`` and holds both.  Every row is in a block; groups of the rarer label
    are in several, so that all blocks stay small.
    """
    keys = dict(rows.groupBy("label").agg(F.approx_count_distinct(key)).collect())
    groups = {label: -(-keys[label] // size) for label in (0, 1)}
    blocks = rows.sparkSession.range(max(groups.values())).withColumnRenamed("id", "block")
    for label, name in ((0, "zeros"), (1, "ones")):
        side = packed(rows.where(F.col("label") == label), key, item, groups[label], name)
        blocks = blocks.join(side, F.col("block") % groups[label] == F.col("group")).drop("group")
    return blocks.select("zeros", "ones")


def ranked(values: DataFrame, places: list[int]) -> list[float]:
    """The values at ``places``, from 0, of the only column of ``values`` in ascending order."""
    wanted = set(places)
    numbered = values.orderBy(values.columns[0], F.rand(7)).rdd.zipWithIndex()  # equal values are spread over tasks
    return sorted(row[0] for row, place in numbered.filter(lambda found: found[1] in wanted).collect())
