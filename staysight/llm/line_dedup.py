"""Removing lines that repeat, up to a few edits, anywhere in a corpus.

The edits allowed grow with the length: so many for every full ``LEAST_CHARS`` characters of the
shorter line.  k edits touch at most k of k + 1 passages that stand apart from each other.  All
passages have an order by hash, the same for every line, and a line is indexed under its first
ones, up to the place in that order where enough of them stand apart.  Of two lines within the
allowed edits, the one whose index ends earlier thus has a passage that the other is indexed
under too, at about the same place.

Lines are paired that share a passage at about the same place in about the same length.  Where
many lines share one, each is first compared only with the most frequent of them, which gathers
the variants of one line without pairing them; then those are paired that are still apart.  Texts
are compared only where the letters of both lines differ by no more than the allowed edits.

A line is told by a 64-bit hash of its text, in the index by half of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staysight.llm.columns import broadcast_small, unused
from staysight.llm.components import connected_components

LEAST_CHARS = 20  # shorter lines repeat only if they are equal
LONG_CHARS = 64  # from here on the passages that index a line are longer
PASSAGE = np.dtype([("passage", "<u4"), ("line", "<u4"), ("level", "u1"), ("place", "u1")])
LIMITS = [0.85 * 1.12 ** i for i in range(10)]  # tried one after the other; lines that need more are indexed under all passages
CHUNK_CHARS = 200_000  # characters indexed at once
FEW_PAIRS = 3  # lines that share a passage are paired at once if there are so few pairs for each
SHARED = "u long, v long, passage long, level int, place int"
BLANK = " \t\r"


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (hash of the text), ``number``, ``line`` (hash) and ``rest`` (text) of all lines that are not blank."""
    return docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("number", "raw")) \
        .select("doc_id", "content", "number", F.btrim("raw", F.lit(BLANK)).alias("rest")) \
        .where("rest != ''") \
        .select("doc_id", "content", "number", F.xxhash64("rest").alias("line"), "rest")


def allowed(size: int, edits: int) -> int:
    """Edits between a line of ``size`` characters and one that is not shorter."""
    return size // LEAST_CHARS * edits


def passage_width(shortest: int, edits: int) -> int:
    """Length of passages of which every line of at least ``shortest`` characters holds more, apart from each other, than edits are allowed."""
    # a longer line has less room for each only where one more edit becomes allowed, and less so each time
    sizes = shortest, (shortest // LEAST_CHARS + 1) * LEAST_CHARS
    return max(1, min(n // (allowed(n, edits) + 1) for n in sizes) * 3 // 4)


def passage_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` characters from each of ``chars`` on, joined from passages of 1, 2, 4 ... characters."""
    count, done, length = len(chars) - width + 1, 0, 1
    part, hashes = chars.astype(np.uint64), np.zeros(count, np.uint64)
    while length <= width:
        if width & length:
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += part[done:done + count]
            done += length
        part = part[:-length] * np.uint64(0xD6E8FEB86659FD93 + 2 * length) + part[length:]
        length *= 2
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def stand_apart(at: np.ndarray, first: np.ndarray, end: np.ndarray, width: int, needed: np.ndarray) -> np.ndarray:
    """Whether of the passages at ``at`` (ascending) those from ``first`` to before ``end`` hold ``needed`` that do not overlap, for every line."""
    following = np.append(np.searchsorted(at, at + width), len(at))  # the next one that does not overlap
    reached, steps = np.searchsorted(at, first), needed - 1
    while steps.any():
        reached = np.where(steps & 1, following[reached], reached)
        following, steps = following[following], steps >> 1
    return reached < np.searchsorted(at, end)


def choose_passages(chars: np.ndarray, size: np.ndarray, width: int, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, line and place in it of the passages that index lines of ``size`` characters, which follow each other in ``chars``."""
    hashes = passage_hashes(chars, width)
    starts = np.cumsum(size) - size
    ends = starts + size - width + 1
    line = np.repeat(np.arange(len(size)), size - width + 1)
    at = np.arange(len(line)) + line * (width - 1)
    # a passage's number in the order, as a multiple of the number up to which about enough are expected
    expected = 65536 / np.maximum(1, size / needed - width + 1)
    order = (hashes[at] & np.uint64(0xFFFF)).astype(np.float32) / expected.astype(np.float32)[line]
    limit, few = np.full(len(size), np.inf, np.float32), np.ones(len(size), bool)
    some = np.flatnonzero(order < LIMITS[-1])
    for most in LIMITS:
        enough = few & stand_apart(at[some[order[some] < most]], starts, ends, width, needed)
        limit[enough] = most
        few &= ~enough
        some = some[few[line[some]]]
    chosen = np.flatnonzero(order < limit[line])
    return hashes[at[chosen]], line[chosen], at[chosen] - starts[line[chosen]]


def level_base(edits: int) -> float:
    """Lengths within the allowed edits are on the same or on neighbouring levels, each so many times as long as the one below."""
    return 1 + 1.2 * edits / LEAST_CHARS


def place_step(edits: int) -> int:
    """A passage that two lines within the allowed edits share moves by this much at most, in 256ths of the line."""
    return math.ceil(256 * edits / LEAST_CHARS)


def indexed(lines: DataFrame, edits: int) -> DataFrame:
    """(bucket, passages): the index of ``lines`` (line, rest) as packed ``PASSAGE`` records, by hash of the passage."""
    longest_short = LONG_CHARS - 1 + allowed(LONG_CHARS - 1, edits)  # may pair with a short line
    base = math.log(level_base(edits))

    def index(rows: pd.DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = rows["rest"].str.len().to_numpy(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_CHARS)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            size = sizes[start:end]
            chars = np.frombuffer("".join(rows["rest"].iloc[start:end]).encode("utf-32-le"), np.uint32)
            hashes, line, place = choose_passages(chars, size, width, size // LEAST_CHARS * edits + 1)
            found = np.empty(len(hashes), PASSAGE)
            found["passage"] = (hashes >> np.uint64(22)).astype(np.uint32)
            found["line"] = rows["line"].to_numpy()[start:end].astype(np.uint32)[line]
            found["level"] = np.minimum(np.log(size) / base, 255).astype(np.uint8)[line]
            found["place"] = place * 256 // size[line]
            yield (hashes >> np.uint64(54)).astype(np.uint16), found

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("line")
            size = batch["rest"].str.len()
            parts = [part for shortest, rows in ((LEAST_CHARS, size <= longest_short), (LONG_CHARS, size >= LONG_CHARS)) if rows.any()
                     for part in index(batch[rows], passage_width(shortest, edits))]
            if parts:
                buckets, found = (np.concatenate(part) for part in zip(*parts))
                order = np.argsort(buckets, kind="stable")
                names, starts = np.unique(buckets[order], return_index=True)
                yield pd.DataFrame({"bucket": names.astype(np.int32),
                                    "passages": [part.tobytes() for part in np.split(found[order], starts[1:])]})

    return lines.select("line", "rest").mapInPandas(pack, "bucket int, passages binary")


def pair_up(found: pd.DataFrame, edits: int, reach: int, close: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> pd.DataFrame:
    """Pairs (u, v) of lines that have a passage at about the same place in about the same length, and are ``close``.

    ``found`` (passage, u, level, place) is in the order of passages and places.  A passage gives its rows of
    ``found`` instead, without ``v``, if it has too many pairs or more than ``reach`` lines at about the same place.
    """
    passage, line, level, place = (found[name].to_numpy(np.int64) for name in ("passage", "u", "level", "place"))
    _, group, sizes = np.unique(passage, return_inverse=True, return_counts=True)
    pairs, of, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.arange(len(found))
    for i in range(1, reach + 1):
        first = first[first + i < len(found)]
        first = first[(group[first + i] == group[first]) & (place[first + i] - place[first] <= place_step(edits))]
        if not len(first):
            break
        near = first[(abs(level[first + i] - level[first]) <= 1) & (line[first + i] != line[first])]
        near = near[close(near, near + i)] if close else near
        pairs.append(np.minimum(line[near], line[near + i]) << 32 | np.maximum(line[near], line[near + i]))
        of.append(group[near])
    pairs, of = np.concatenate(pairs), np.concatenate(of)
    many = np.bincount(of, minlength=len(sizes)) > FEW_PAIRS * sizes
    many[group[first]] = True
    pairs = np.unique(pairs[~many[of]]).view(np.uint64)
    pairs = pd.DataFrame({"u": (pairs >> np.uint64(32)).astype(np.int64), "v": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)})
    return pd.concat([pairs, found[many[group]]]).reindex(columns=["u", "v", "passage", "level", "place"]).astype("Int64")


def shared_passages(lines: DataFrame, edits: int) -> DataFrame:
    """What ``pair_up`` gives for the index of ``lines``; lines are told by the lower half of their hashes."""
    def meet(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(packed["passages"]), PASSAGE)
        found = found[np.argsort(found["passage"].astype(np.uint64) << np.uint64(32) | found["line"])]
        found = found[np.append(True, found[1:] != found[:-1])]  # copies of a line
        beside = lambda near: (np.append(near, False) | np.append(False, near))[:len(found)]
        found = found[beside(found["passage"][1:] == found["passage"][:-1])]
        for column, most in (("level", 1), ("place", place_step(edits))):
            found = found[np.lexsort((found[column], found["passage"]))]
            near = np.diff(found[column].astype(np.int64)) <= most
            found = found[beside(near & (found["passage"][1:] == found["passage"][:-1]))]
        return pair_up(pd.DataFrame({"passage": found["passage"].astype(np.int64) | key[0] << 32, "u": found["line"].astype(np.int64),
                                     "level": found["level"], "place": found["place"]}), edits, 50)

    return indexed(lines, edits).groupBy("bucket").applyInPandas(meet, SHARED)


def close_by_letters(shared: DataFrame, marks: DataFrame, edits: int) -> DataFrame:
    """What ``pair_up`` gives for the rows of ``shared`` without ``v``, if lines with too different letters are not paired."""
    def meet(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["passage", "place"], ignore_index=True)
        counts = found[["low", "high"]].to_numpy(np.int64).copy().view(np.uint8).astype(np.int16)
        size = found["size"].to_numpy(np.int64)

        def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            more, most = counts[a] - counts[b], np.minimum(size[a], size[b]) // LEAST_CHARS * edits
            return (np.maximum(more, 0).sum(axis=1) <= most) & (np.maximum(-more, 0).sum(axis=1) <= most)

        return pair_up(found[["passage", "u", "level", "place"]], edits, 400, close)

    return shared.where("v IS NULL").join(marks, F.col("u") == F.col("half")) \
        .select("passage", "u", "level", "place", "size", "letters.low", "letters.high") \
        .groupBy(F.pmod("passage", F.lit(256))).applyInPandas(meet, SHARED)


@F.pandas_udf(StructType([StructField("low", LongType()), StructField("high", LongType())]))
def letters(texts: pd.Series) -> pd.DataFrame:
    """How often each of 16 groups of characters occurs in a text, up to 255 times: a byte for each."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts)), texts.str.len())
    counts = np.bincount(text * 16 + chars % 16, minlength=16 * len(texts))
    return pd.DataFrame(np.minimum(counts, 255).astype(np.uint8).view(np.int64).reshape(-1, 2), columns=["low", "high"])


def more_letters(a: str, b: str) -> Column:
    """By how much the ``letters`` of ``a`` outnumber those of ``b``, in the groups where they do: each takes an edit."""
    count = lambda side, half, i: F.shiftrightunsigned(f"{side}.letters.{half}", 8 * i).bitwiseAND(F.lit(255))
    return sum((F.greatest(count(a, half, i) - count(b, half, i), F.lit(0)) for half in ("low", "high") for i in range(8)), F.lit(0))


def near_links(pairs: DataFrame, marks: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Links (u, v) between lines within the allowed edits, among ``pairs`` of halves of hashes.

    ``marks`` has the hash, size and letters of the lines, ``lines`` their texts.
    """
    marks = marks.select("half", "line", "size", "letters")
    most = F.floor(F.least("a.size", "b.size") / LEAST_CHARS) * edits
    pairs = pairs.distinct().join(marks.alias("a"), F.col("u") == F.col("a.half")).join(marks.alias("b"), F.col("v") == F.col("b.half")) \
        .where((more_letters("a", "b") <= most) & (more_letters("b", "a") <= most)) \
        .select(F.col("a.line").alias("u"), F.col("b.line").alias("v")).checkpoint()
    needed = pairs.select(F.explode(F.array("u", "v")).alias("line")).distinct().checkpoint()
    texts = lines.join(broadcast_small(needed), "line").select("line", "rest").dropDuplicates(["line"]).checkpoint()
    return pairs.join(texts.select(F.col("line").alias("u"), F.col("rest").alias("a")), "u") \
        .join(texts.select(F.col("line").alias("v"), F.col("rest").alias("b")), "v") \
        .where(is_near("a", "b", edits)).select("u", "v").checkpoint()


def is_near(a: str, b: str, edits: int) -> Column:
    """Whether the texts in columns ``a`` and ``b`` are within the edits allowed for the shorter one."""
    most = f"cast(floor(least(length({a}), length({b})) / {LEAST_CHARS}) * {edits} as int)"
    return F.expr(f"abs(length({a}) - length({b})) <= {most} and levenshtein({a}, {b}, {most}) >= 0")


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """(line, root) of every one of ``lines`` (line, rest) that another resembles: equal roots are connected."""
    shared = shared_passages(lines, edits).checkpoint()
    halves = shared.select(F.explode(F.array("u", "v")).alias("half")).where("half IS NOT NULL").distinct().checkpoint()
    marks = lines.withColumn("half", F.col("line").bitwiseAND(F.lit(0xFFFFFFFF))).join(broadcast_small(halves), "half") \
        .select("half", "line", F.length("rest").alias("size"), letters("rest").alias("letters")) \
        .groupBy("half", "line", "size", "letters").agg(F.count("*").alias("times")).checkpoint()
    closer = close_by_letters(shared, marks.select("half", "size", "letters"), edits).checkpoint()
    few = shared.union(closer).where("v IS NOT NULL").select("u", "v")
    many = closer.where("v IS NULL").select("passage", "level", "place", F.col("u").alias("half")) \
        .join(marks.select("half", "line", "times"), "half").checkpoint()

    frequent = many.groupBy("passage", "level").agg(F.max(F.struct("times", "half"))["half"].alias("v"))
    hubs = many.select("passage", "level", F.col("half").alias("u")).join(frequent, ["passage", "level"]) \
        .where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    links = near_links(few.union(hubs), marks, lines, edits)

    roots = connected_components(links).checkpoint()
    step = F.floor(F.col("place") / place_step(edits))
    rooted = many.join(broadcast_small(roots), many["line"] == roots["node"], "left") \
        .select("passage", "level", step.alias("step"), "half", F.coalesce("root", "line").alias("root")).distinct()
    one = rooted.select("passage", "level", "step", F.col("half").alias("u"), F.col("root").alias("root_u"))
    around = lambda column: F.explode(F.array(*(F.col(column) + i for i in (-1, 0, 1))))
    other = rooted.withColumn("level", around("level")).withColumn("step", around("step")) \
        .select("passage", "level", "step", F.col("half").alias("v"), F.col("root").alias("root_v"))
    apart = one.join(other, ["passage", "level", "step"]).where("u < v AND root_u != root_v").select("u", "v")
    roots = connected_components(links.union(near_links(apart, marks, lines, edits)))
    return roots.select(F.col("node").alias("line"), "root").union(roots.select("root", "root").distinct())


def repeated_lines(docs: DataFrame, edits: int) -> DataFrame:
    """``doc_id``, ``content`` (hash of the text) and ``repeated``: numbers of the lines seen before, from 0.

    Lines count as the same if they are equal without the white space around them, or connected
    by steps of at most ``edits`` edits for every full ``LEAST_CHARS`` characters.  Of all these the first stays: that of the lowest
    document id (null comes last), and within a document the upper one.  Lines of fewer than
    ``LEAST_CHARS`` characters must be equal, and blank lines are never repeated.  Rows that repeat a document are one document.
    """
    lines = lines_of(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content", "number")
    totals = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    several = totals.join(near_lines(lines.select("line", "rest").where(F.length("rest") >= LEAST_CHARS), edits), "line", "left") \
        .where("root IS NOT NULL OR first < last") \
        .select("line", "first", F.coalesce("root", "line").alias("root")).checkpoint()
    first = several.groupBy("root").agg(F.min("first").alias("first"))
    kept = several.select("line", "root").join(first, "root").select("line", "first").checkpoint()
    return lines.join(broadcast_small(kept), "line").where(place != F.col("first")) \
        .groupBy("doc_id", "content").agg(F.sort_array(F.collect_set("number")).alias("repeated"))


def with_repeated(docs: DataFrame, edits: int) -> tuple[DataFrame, Column]:
    """``docs`` with one more column, and that column: the numbers of ``repeated_lines``, empty if there are none."""
    found = repeated_lines(docs.select("doc_id", "text"), edits).checkpoint()
    content, name = unused(docs, "content"), unused(docs, "repeated")
    found = broadcast_small(found.select(F.col("doc_id").alias("found_id"), F.col("content").alias("found_content"),
                                         F.col("repeated").alias("found_repeated")))
    keyed = docs.withColumn(content, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(found["found_id"]) & (keyed[content] == found["found_content"])
    joined = keyed.join(found, same, "left").select(
        *(keyed[c] for c in docs.columns), F.coalesce(found["found_repeated"], F.array().cast("array<int>")).alias(name))
    return joined, joined[name]


def remove_repeated_lines(docs: DataFrame, edits: int) -> DataFrame:
    """``docs`` without repeated lines in ``text``; the columns and all other documents stay as they are.

    A document is left out as a copy if nothing but blank lines would remain of it.  Null texts
    and texts without repeated lines stay.
    """
    marked, repeated = with_repeated(docs, edits)
    rest = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains(repeated, number))
    own = F.exists(rest, lambda line: F.btrim(line, F.lit(BLANK)) != "")
    return marked.where((F.size(repeated) == 0) | own) \
        .withColumn("text", F.when(F.size(repeated) > 0, F.array_join(rest, "\n")).otherwise(F.col("text"))) \
        .select(docs.columns)
