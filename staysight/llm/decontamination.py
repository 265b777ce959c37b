"""Finding benchmark passages in documents with an FM-index of every shard.

A shard is one batch of documents that a task reads.  Its words are numbered by the words of the
benchmark; runs of such words go into one text, whose suffix order gives the Burrows-Wheeler
transform.  A test phrase is searched backwards, word by word, with ranks from a wavelet tree,
and its occurrences are located from sampled suffix positions.  Words that the benchmark lacks
cannot be part of an occurrence, so they only separate the runs.

A large benchmark is searched in parts of bounded size, each adding its hits to those before.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.llm.columns import unused
from staysight.llm.words import alphanumeric_words

SAMPLE = 8  # every eighth text position is kept with its suffix
PART_BYTES = 16_000_000  # benchmark text that is broadcast and searched at once, about
END, BREAK = 0, 1  # the number that ends an indexed text, and the one between runs; words follow

# The words that alphanumeric_words() gives, before A-Z are lowered.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = ("n_words long, n_hit long, items array<string>, firsts array<int>, lasts array<int>, "
        "starts array<int>, ends array<int>")


class Phrases:
    """The test phrases: every run of ``length`` words of an item, or all words of a shorter item.

    ``starts`` and ``owners`` hold, for each phrase length, where the phrases begin in ``words``
    (the numbered words of all items) and which items they are from.
    """

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.items = [item for item, _ in items]
        self.number: dict[bytes, int] = {}
        texts = [[self.number.setdefault(word, len(self.number) + BREAK + 1) for word in alphanumeric_words(text)]
                 for _, text in items]
        self.words = np.array([word for text in texts for word in text], np.int32)
        sizes = np.array([len(text) for text in texts], np.int64)
        first = np.cumsum(sizes) - sizes
        self.starts, self.owners = {}, {}
        for size in np.unique(np.minimum(sizes[sizes > 0], length)).tolist():
            own = np.flatnonzero(sizes >= length if size == length else sizes == size)
            phrases = sizes[own] - size + 1
            offset = np.arange(phrases.sum()) - np.repeat(np.cumsum(phrases) - phrases, phrases)
            self.starts[size] = np.repeat(first[own], phrases) + offset
            self.owners[size] = np.repeat(own, phrases)


class WaveletTree:
    """Ranks of numbers: how often one occurs before a place."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            place = np.where(one, zeros + before[place], place - before[place])
        return place - start


class FMIndex:
    """Backward search in a text of numbers up to ``most`` that ends with its only ``END``."""

    def __init__(self, text: np.ndarray, most: int):
        order = suffix_order(text)
        self.transform = text[order - 1]  # the number before each suffix; the first suffix follows the last number
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])
        self.ranks = WaveletTree(self.transform, max(1, int(most).bit_length()))
        self.position = np.where(order % SAMPLE == 0, order, -1)

    def find(self, words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the phrases ``words[start:start + size]`` occur, and the ranges [low, high) of suffixes that begin with them."""
        phrase = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.transform), np.int64)
        for step in reversed(range(size)):
            word = words[starts[phrase] + step]
            low = self.first[word] + self.ranks.rank(word, low)
            high = self.first[word] + self.ranks.rank(word, high)
            met = low < high
            phrase, low, high = phrase[met], low[met], high[met]
        return phrase, low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back in the text until a sampled one is met."""
        found, steps = self.position[suffixes], np.zeros(len(suffixes), np.int64)
        while len(walking := np.flatnonzero(found < 0)):
            word = self.transform[suffixes[walking]]
            suffixes = suffixes.copy()
            suffixes[walking] = self.first[word] + self.ranks.rank(word, suffixes[walking])
            steps[walking] += 1
            found[walking] = self.position[suffixes[walking]]
        return found + steps


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by doubling the compared length.

    As the last number occurs nowhere else, no comparison goes beyond the end.
    """
    rank, length = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[-1] == len(text) - 1:
            return order
        rank = np.empty_like(new)
        rank[order] = new
        length *= 2


def expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), and for each the range it is from."""
    times = high - low
    of = np.repeat(np.arange(len(low)), times)
    return low[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times), of


def search_shard(texts: list[str], phrases: Phrases, earlier: pd.DataFrame) -> pd.DataFrame:
    """What of ``phrases`` occurs in each text, added to the hits found ``earlier`` (or nulls); one row of ``HITS`` a text."""
    n_words, runs, places = [], [np.zeros(0, np.int32)], []
    shortest = min(phrases.starts, default=1)
    for k, text in enumerate(texts):
        words = alphanumeric_words(text)
        n_words.append(len(words))
        known = np.fromiter(map(phrases.number.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]]))).reshape(-1, 2)
        for start, end in edges[np.diff(edges)[:, 0] >= shortest]:
            runs.append(np.append(known[start:end], np.int32(BREAK)))
            places.append((k, start, len(runs[-1])))
    items = [set() if own is None else set(own) for own in earlier["items"]]
    # numbers of hit words
    hits = [[] if firsts is None else [np.arange(first, last + 1) for first, last in zip(firsts, lasts)]
            for firsts, lasts in zip(earlier["firsts"], earlier["lasts"])]
    if places:
        text = np.concatenate([*runs, np.array([END], np.int32)])
        doc, first, length = np.array(places).T
        begin = np.cumsum(length) - length
        index = FMIndex(text, len(phrases.number) + BREAK)
        covered = np.zeros(len(text) + 1, np.int64)  # by how many more occurrences than the word before
        for size, starts in phrases.starts.items():
            phrase, low, high = index.find(phrases.words, starts, size)
            suffix, of = expanded(low, high)
            position = index.locate(suffix)
            np.add.at(covered, position, 1)
            np.add.at(covered, position + size, -1)
            owner = doc[np.searchsorted(begin, position, "right") - 1]
            for k, item in np.unique(np.stack([owner, phrases.owners[size][phrase[of]]]), axis=1).T:
                items[k].add(phrases.items[item])
        hit = np.flatnonzero(np.cumsum(covered) > 0)
        run = np.searchsorted(begin, hit, "right") - 1
        own, at = np.unique(run, return_index=True)
        for r, part in zip(own, np.split(hit, at[1:])):
            hits[doc[r]].append(first[r] + part - begin[r])
    rows = []
    for text, n, own, found in zip(texts, n_words, items, hits):
        hit = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        apart = np.flatnonzero(np.diff(hit) > 1)
        firsts, lasts = (hit[[0, *apart + 1]], hit[[*apart, -1]]) if len(hit) else (hit, hit)
        spans = [word.span() for word in WORD.finditer(text)] if len(hit) else []
        rows.append((n, len(hit), sorted(own), firsts, lasts, [spans[k][0] for k in firsts], [spans[k][1] for k in lasts]))
    return pd.DataFrame(rows, columns=[column.split()[0] for column in HITS.split(", ")])


def searcher(phrases: Broadcast) -> Callable[[Column, Column], Column]:
    """A function of texts and earlier hits that searches the broadcast ``phrases``."""
    @F.pandas_udf(HITS)
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        return search_shard(texts.tolist(), phrases.value, earlier)

    return search.asNondeterministic()  # so marked, a filter on the result does not repeat the search


def with_hits(docs: DataFrame, benchmark: DataFrame, length: int, part_bytes: int = PART_BYTES) -> tuple[DataFrame, Column]:
    """``docs`` with one more column, and that column: what of ``benchmark`` (item_id, text) occurs in ``text``.

    A struct of ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids as text,
    sorted), the merged runs of hit words by their numbers (``firsts`` to ``lasts``) and by
    characters (``starts`` up to ``ends``).  Null texts have no words, on either side; items
    without words and without an id occur nowhere.  An item given twice counts once.

    About ``part_bytes`` of the benchmark are searched at once.  Between parts the documents are
    written to the shared folder, so that no task ever holds two parts.
    """
    given = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL") \
        .select(F.col("item_id").cast("string"), "text").distinct()
    parts = max(1, -(-(given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    name = unused(docs, "hits")
    earlier = F.lit(None).cast("struct<" + HITS.replace(" ", ":").replace(",:", ",") + ">")
    for part in range(parts):
        rows = given.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(row) for row in rows], length))

        docs = docs.withColumn(name, searcher(phrases)(F.coalesce("text", F.lit("")), earlier))
        if part < parts - 1:
            docs = docs.checkpoint()
        earlier = F.col(name)
    return docs, docs[name]


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """``docs`` without the benchmark passages in ``text``; other documents stay as they are.

    A space takes a passage's place.  Documents with no other words are left out.
    """
    marked, hits = with_hits(docs, benchmark, length)
    text, n = F.coalesce("text", F.lit("")), F.size(hits["starts"])
    start = lambda k: F.when(k == 0, 0).otherwise(F.get(hits["ends"], k - 1))
    end = lambda k: F.when(k == n, F.length(text)).otherwise(F.get(hits["starts"], k))
    rest = F.transform(F.sequence(F.lit(0), n), lambda k: F.substring(text, start(k) + 1, end(k) - start(k)))
    return marked.where((hits["n_hit"] == 0) | (hits["n_hit"] < hits["n_words"])) \
        .withColumn("text", F.when(n > 0, F.array_join(rest, " ")).otherwise(F.col("text"))).select(docs.columns)
