"""Comparing all items of neighbouring cells, tile against tile.

Items are dealt to cells by a few whole numbers that can differ only a little between items that
match, and each cell is cut into tiles of bounded size.  Pairs of tiles are formed by their names
alone and spread over all tasks before the items are fetched, so a crowded cell is shared out like
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.columns import broadcast_small

# Work of one task, about: a unit for each pair of items, and more for each item fetched and each pair of tiles begun.
TASK_WORK, FETCH_WORK, PAIR_WORK = 1 << 30, 1000, 150_000


def tile_pairs(items: DataFrame, keys: list[str], item: Column, size: int, steps: list[tuple[int, ...]]) -> DataFrame:
    """Pairs of tiles as arrays ``a`` and ``b`` of ``item``, sorted, that hold every pair of different items
    whose cells (``keys``) are one of ``steps`` apart.  Of a step and its opposite only one may be given.
    A tile is also paired with itself.
    """
    counts = items.groupBy(keys).agg(F.count("*").alias("count")).checkpoint()
    parts = counts.select(*keys, F.ceil(F.col("count") / size).alias("parts"))
    tiles = items.select(*keys, item.alias("item")).join(broadcast_small(parts), keys) \
        .groupBy(F.struct(*keys).alias("cell"), F.pmod(F.xxhash64("item"), "parts").alias("part")) \
        .agg(F.sort_array(F.collect_list("item")).alias("items")).checkpoint()

    names = tiles.select("cell", "part", F.size("items").cast("long").alias("n"))
    near = F.array(*(F.struct(*((F.col("cell")[key] + by).alias(key) for key, by in zip(keys, step))) for step in steps))
    left = names.select(F.struct("cell", "part").alias("left"), F.col("n").alias("n_left"), F.explode(near).alias("cell"))
    pairs = left.join(names, "cell").where("left.cell != cell OR left.part <= part") \
        .select("left", F.struct("cell", "part").alias("right"), (F.col("n_left") * F.col("n") + FETCH_WORK * (F.col("n_left") + F.col("n")) + PAIR_WORK).alias("work")).checkpoint()
    work = pairs.agg(F.sum("work")).first()[0] or 0

    named = tiles.select(F.struct("cell", "part").alias("name"), "items")
    return pairs.select("left", "right") \
        .join(named.select(F.col("name").alias("left"), F.col("items").alias("a")), "left") \
        .join(named.select(F.col("name").alias("right"), F.col("items").alias("b")), "right") \
        .repartition(max(1, -(-work // TASK_WORK)), "left", "right").select("a", "b")
