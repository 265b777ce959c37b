"""Token counts under a byte-level BPE vocabulary, without producing token ids.

Each piece of text starts as a linked list of single bytes, and a heap holds its adjacent
pairs by merge rank.  Popping the lowest rank merges that pair and queues the two pairs it
forms with its neighbours, so a piece of n bytes costs O(n log n) however long it is.  The
token count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE cuts text into pieces before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces a Python worker remembers; beyond that it forgets all and starts again.
REMEMBERED = 500_000
# Longer pieces are rare and not worth remembering.
REMEMBERED_LENGTH = 40



class Merges:
    """The merge table: ``ranks`` of symbol pairs, keyed left << 20 | right, and the symbol each rank makes."""

    def __init__(self, pairs: list[tuple[str, str]], symbol: dict[str, int]):
        self.ranks: dict[int, int] = {}
        self.makes: list[int] = []
        for rank, (left, right) in enumerate(pairs):
            self.ranks[symbol[left] << 20 | symbol[right]] = rank
            self.makes.append(symbol.setdefault(left + right, 256 + rank))


def read_vocabulary(path: str) -> tuple[Merges, list[str]]:
    """Merge table and special strings of a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Vocabulary files write a byte as a printable character: itself, or the next free one from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    symbol = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
    return Merges(pairs, symbol), [token["content"] for token in spec.get("added_tokens", [])]


def count_merged(piece: bytes, merges: Merges) -> int:
    """Symbols left of one piece after all merges."""
    ranks = merges.ranks
    end = len(piece)
    symbols = list(piece)
    following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
    # waiting[i]: rank of the pair that starts at i, or None; a heap entry is rank << 32 | i
    waiting = [ranks.get(a << 20 | b) for a, b in zip(symbols, symbols[1:])]
    heap = [rank << 32 | i for i, rank in enumerate(waiting) if rank is not None]
    waiting.append(None)
    heapq.heapify(heap)
    count = end
    while heap:
        entry = heapq.heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        if waiting[i] != rank:
            continue  # an earlier merge took one of the two
        count -= 1
        symbol = symbols[i] = merges.makes[rank]
        taken = following[i]
        after = following[i] = following[taken]
        waiting[i] = waiting[taken] = None
        if after < end:
            previous[after] = i
            rank = waiting[i] = ranks.get(symbol << 20 | symbols[after])
            if rank is not None:
                heapq.heappush(heap, rank << 32 | i)
        before = previous[i]
        if before >= 0:
            rank = waiting[before] = ranks.get(symbols[before] << 20 | symbol)
            if rank is not None:
                heapq.heappush(heap, rank << 32 | before)
    return count


class TokenCounter:
    """Counts tokens of whole texts, remembering the counts of short pieces."""

    def __init__(self, merges: Merges, specials: list[str]):
        self.merges = merges
        longest_first = sorted(map(regex.escape, specials), key=len, reverse=True)
        self.specials = regex.compile("|".join(longest_first)) if specials else None
        self.known: dict[str, int] = {}

    def piece(self, piece: str) -> int:
        count = count_merged(piece.encode(), self.merges)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = count
        return count

    def __call__(self, text: str) -> int:
        """Tokens of ``text``; a special string inside it is one token."""
        parts = self.specials.split(text) if self.specials else [text]
        total, known = len(parts) - 1, self.known
        for part in parts:
            for piece in PIECES.findall(part):
                total += known.get(piece) or self.piece(piece)
        return total


def count_tokens(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file; only the driver reads it, and its
    merges (a fixed table, well under 100,000 rows) are broadcast.  A null text counts as
    empty: no bytes and no tokens.  Repeated rows and null ids give a row each; other columns
    are ignored.
    """
    # a worker keeps its copy, and with it the remembered pieces, from task to task
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(*read_vocabulary(vocabulary)))

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter.value).astype("int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                       n_tokens(text).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
