"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the document's
word shingles, so similar texts differ in few bits.  Fingerprints are compared exactly, tile
against tile, with exclusive-or and bit counts.  A tile holds fingerprints with equal population
counts in each of their four 16-bit words.  Two fingerprints differ in at least as many bits as
these counts do, so pairs of tiles whose counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.columns import unused
from staysight.llm.components import connected_components
from staysight.llm.tiles import tile_pairs
from staysight.llm.words import spaced_words

WORDS = 4  # 16-bit words whose population counts name a tile
TILE = 1024  # fingerprints in a tile, about
BLOCK = 1 << 16  # shingles whose bits are counted at once


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``length`` words, or of all words if there are fewer."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(length))) if len(words) >= length else [words]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(b" ".join(run), 42) for run in runs), np.uint64)


def fingerprint(text: str, length: int) -> int:
    """Bit k is 1 if it is 1 in more than half of the shingle hashes; 0 without words."""
    hashes = shingle_hashes(text, length)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(docs: DataFrame, length: int) -> Column:
    """Fingerprint of ``text`` as a signed 64-bit integer; null texts count as empty."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, length) for text in texts], dtype="int64")

    return fingerprints(F.coalesce(docs["text"], F.lit("")))


def link_tiles(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links (u, v) that connect what is within ``radius`` in each pair of tiles ``a`` and ``b``.

    Pairs that are linked through others are not listed, so a tile pair never gives more links
    than it has fingerprints, however many of them are near each other.
    """
    for batch in batches:
        out = []
        for a, b in zip(batch["a"], batch["b"]):
            differing = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64))
            i, j = np.nonzero(differing <= radius)
            nodes, ends = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
            i, j = ends[:len(i)], ends[len(i):]
            root = np.arange(len(nodes))
            while True:
                low = root.copy()
                np.minimum.at(low, i, root[j])
                np.minimum.at(low, j, root[i])
                low = low[low]
                if (low == root).all():
                    break
                root = low
            linked = root != np.arange(len(nodes))
            out.append(pd.DataFrame({"u": nodes[linked], "v": nodes[root[linked]]}))
        yield pd.concat(out) if out else pd.DataFrame({"u": [], "v": []}, dtype="int64")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) with the same connected components as all pairs of distinct ``fingerprint``
    values that differ in at most ``radius`` bits."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF)).alias(f"c{k}") for k in range(WORDS)]
    # each unordered pair of cells once: the first non-zero difference is positive
    steps = [d for d in product(range(-radius, radius + 1), repeat=WORDS)
             if sum(map(abs, d)) <= radius and d >= (0,) * WORDS]
    pairs = tile_pairs(prints.select("fingerprint", *counts), [f"c{k}" for k in range(WORDS)], F.col("fingerprint"), TILE, steps)
    return pairs.mapInPandas(lambda batches: link_tiles(batches, radius), "u long, v long")


def grouped(docs: DataFrame, length: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Every document as (doc_id, content, fingerprint), and every fingerprint's ``root``.

    ``content`` is a hash of the text; equal roots mean one group of near duplicates.
    """
    prints = docs.select("doc_id", F.xxhash64("text").alias("content"),
                         simhash(docs, length).alias("fingerprint")).checkpoint()
    distinct = prints.select("fingerprint").distinct()
    roots = connected_components(near_links(distinct, radius))
    return prints, distinct.join(roots, distinct["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, length: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id``
    is the lowest id of the documents reachable over links (null only if all their ids are
    null).  Texts without words have fingerprint 0 and are linked like others.  Repeated rows
    give a row each; equal fingerprints are compared once.
    """
    prints, rooted = grouped(docs, length, radius)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(rooted, "fingerprint")
    lowest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, length: int, radius: int) -> DataFrame:
    """One row of ``docs`` for every group of near duplicates, with all its columns.

    It is the row with the lowest id; a row without an id stays only if no row of the group has
    one.  Rows that share this id are told apart by a hash of their text, and of rows that share
    both any one stays.
    """
    prints, rooted = grouped(docs, length, radius)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).join(rooted, "fingerprint") \
        .groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.content")
    content = unused(docs, "content")
    keyed = docs.withColumn(content, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(first["doc_id"]) & (keyed[content] == first["content"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", content]).select(docs.columns)
