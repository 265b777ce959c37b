"""Document fingerprints from spot signatures (SpotSigs).

Common words are dense in running text and rare in menus and lists, so they mark the places
worth remembering: every common word, with the next content words after it, is a signature.
The set of a document's signatures is its fingerprint; the likeness of two documents is the
Jaccard similarity of their sets.  Sets are parted by size: only sets of the same or the next
part can reach ``LEAST`` in common, and the comparison ends as soon as that is out of reach.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.words import alphanumeric_words

# Common words of English, German, French and Spanish that start a signature.
ANCHORS = frozenset("""
    a an and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au ce dans des du elle en est et il la le les par pas pour que qui sur un une
    al con de del el es las los no para por se su una y
    """.encode().split())
CHAIN = 2  # content words after the common word
STRETCH = 3  # content words without a common word between them before one counts as common
LEAST = 0.05  # likeness below this is given as 0

Signatures = frozenset[int]


def signatures(text: str) -> Signatures:
    """Hashes of (common word, next ``CHAIN`` content words) all over the text.

    Where ``STRETCH`` content words follow each other, as in lists, the next one starts a chain
    like a common word.  A text too short for any chain has one signature made of all its words.
    """
    words = alphanumeric_words(text)
    content, anchors, stretch = [], [], 0
    for word in words:
        common = word in ANCHORS
        if not common:
            content.append(word)
            stretch += 1
        if common or stretch > STRETCH:
            anchors.append((word, len(content)))
            stretch = 0
    last, digest = len(content) - CHAIN, xxhash.xxh3_64_intdigest
    chains = [(anchor, *content[at:at + CHAIN]) for anchor, at in anchors if at <= last] or [words]
    return frozenset(digest(b" ".join(chain)) for chain in chains) if words else frozenset()


def size_part(size: int) -> int:
    """Part of a set's size; sizes two parts apart differ by more than a factor of 1 / ``LEAST``."""
    return int(math.log(size, 1 / LEAST)) if size else -2


def likeness(a: Signatures, b: Signatures) -> float:
    """Jaccard similarity, or 0 where it is below ``LEAST``; two empty sets are alike."""
    if a == b:
        return 1.0
    small, large = sorted((a, b), key=len)
    if size_part(len(large)) - size_part(len(small)) > 1:
        return 0.0
    needed = LEAST * (len(a) + len(b)) / (1 + LEAST)  # n in common give n / (|a| + |b| - n)
    shared = 0
    for left, signature in enumerate(small, 1 - len(small)):
        shared += signature in large
        if shared - left < needed:
            return 0.0
    return shared / (len(a) + len(b) - shared)


def digest(found: Signatures) -> str:
    """The fingerprint as text: a digest of the sorted signatures."""
    return hashlib.md5(b"".join(s.to_bytes(8) for s in sorted(found))).hexdigest()


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def compare_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint every own row and compare it with its edit and with the row after it."""
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    previous = None
    for batch in batches:
        out = []
        for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["own"]):
            if not own and not previous:
                continue
            found = signatures(text)
            if previous:
                before_id, before, known = previous
                changed = edited(before, text)
                near = signatures(changed)
                out.append((before_id, len(before), hashlib.sha256(changed.encode()).hexdigest(), digest(known),
                            digest(near), likeness(known, near), likeness(known, found)))
            previous = (doc_id, text, found) if own else None
        yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, own) in partitions that hold a range of ids each, in order.

    A partition ends with the first row of the next range, and the last one with the first row
    of all; ``own`` is false for these.  Null ids come first, and rows with equal ids are ordered
    by a hash of their text.  Every text moves once.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))

    def range_of(bounds: list[int]) -> Column:
        @F.pandas_udf("int")
        def search(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(np.array(bounds, np.int64), keys, "right").astype(np.int32))

        return search(key)

    quantiles = F.percentile_approx(key, [k / ranges for k in range(ranges)], 10_000)
    bounds = docs.agg(quantiles).first()[0] or []
    # the driver holds one id for each range
    firsts = sorted(r[0] for r in docs.groupBy(range_of(bounds)).agg(F.min(key).alias("first")).select("first").collect())
    count = max(1, len(firsts))
    place = F.struct((F.col("range") - 1).alias("range"), F.lit(True).alias("own"))
    ahead = F.struct(F.pmod(F.col("range") - 2, F.lit(count)).alias("range"), F.lit(False).alias("own"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_of(firsts).alias("range")) \
        .select("doc_id", "text", F.inline(F.when(key.isin(firsts), F.array(place, ahead)).otherwise(F.array(place)))) \
        .repartitionById(count, F.col("range")) \
        .sortWithinPartitions("range", F.desc("own"), F.asc_nulls_first("doc_id"), F.xxhash64("text")) \
        .select("doc_id", "text", "own")


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  The next document is the one with the next id; the first
    follows the last, and a single document follows itself.  The edited copy ends in the start of
    the next document instead of its own last quarter.  A null text counts as empty, and empty
    texts are alike.  Repeated rows follow each other and give a row each.
    """
    return in_order(docs).mapInPandas(
        compare_rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")
