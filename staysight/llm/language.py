"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to ``ORDER`` bytes long with the counts of the
bytes that followed them.  A byte costs -log2 of its share in the longest context seen; where
the context never saw it, the byte costs the context's escape probability and is priced in the
next shorter context.  The language whose frozen counts give the whole text the shortest code
wins.

Texts are priced as UTF-8 in lower case, with all 256 byte values told apart.  A context and the
byte after it pack into 32 bits, and a tree holds only those that its language has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3  # bytes of context
SYMBOLS = 256
# Bytes of training text of a language, about.
MAX_TRAINING_BYTES = 8_000_000
# Bytes priced at once, which bounds the memory a very long text takes.
BLOCK = 1 << 20
UNKNOWN = "und"


def grams(text: str) -> Iterator[np.ndarray]:
    """Every byte of ``text`` packed with the ``ORDER`` bytes before it, in blocks.

    The text starts as if zeros came before it.
    """
    data = np.frombuffer(bytes(ORDER) + text.lower().encode(), np.uint8)
    for start in range(0, len(data) - ORDER, BLOCK):
        part = data[start:start + BLOCK + ORDER].astype(np.uint32)
        yield part[:-3] << 24 | part[1:-2] << 16 | part[2:-1] << 8 | part[3:]


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (lang, gram, n) of the texts, summed over about ``BLOCK`` bytes of a language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for block in chain((block for text in texts for block in grams(text)), [None]):
                if held and (block is None or size >= BLOCK):
                    seen, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": seen.astype(np.int64), "n": n})
                    held, size = [], 0
                if block is not None:
                    held.append(block)
                    size += len(block)


class Contexts:
    """Costs in bits after all contexts of one length: of the bytes that followed each, and of leaving it."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.grams, at = np.unique(grams, return_inverse=True)
        n = np.bincount(at, n)
        self.contexts, of, kinds = np.unique(self.grams // SYMBOLS, return_inverse=True, return_counts=True)
        total = np.bincount(of, n) + kinds
        self.costs = np.log2(total[of] / n).astype(np.float32)
        self.escapes = np.log2(total / kinds).astype(np.float32)


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``values``, and whether they are there."""
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return place, values[place] == wanted


class ContextTrees:
    """A tree for each language: its contexts by length."""

    def __init__(self, counts: pd.DataFrame):
        self.trees = {}
        for lang, own in sorted(counts.groupby("lang")):
            gram, n = own["gram"].to_numpy(np.uint32), own["n"].to_numpy(np.float64)
            self.trees[lang] = [Contexts(self.tail(gram, order), n) for order in range(ORDER + 1)]
        self.langs = list(self.trees)

    @staticmethod
    def tail(gram: np.ndarray, order: int) -> np.ndarray:
        """The last byte of each gram with ``order`` bytes before it."""
        return gram & np.uint32(SYMBOLS ** (order + 1) - 1)

    def price(self, tree: list[Contexts], gram: np.ndarray, order: int) -> np.ndarray:
        """Cost of the last byte of each gram after ``order`` bytes of context."""
        if order < 0:
            return np.full(len(gram), np.log2(SYMBOLS), np.float32)
        level, gram = tree[order], self.tail(gram, order)
        place, seen = find(level.grams, gram)
        cost = level.costs[place]
        if not seen.all():
            new = gram[~seen]
            context, met = find(level.contexts, new // SYMBOLS)
            cost[~seen] = np.where(met, level.escapes[context], 0) + self.price(tree, new, order - 1)
        return cost

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree takes for the whole text."""
        bits = np.zeros(len(self.langs))
        for block in grams(text):
            gram, n = np.unique(block, return_counts=True)
            bits += [self.price(tree, gram, ORDER) @ n.astype(np.float64) for tree in self.trees.values()]
        return bits

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability when all were equally likely before."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def learn_languages(docs: DataFrame, usable: Column) -> ContextTrees:
    """Context trees from the documents where ``usable`` holds and ``text`` and ``lang`` are set.

    Of a language with more than ``MAX_TRAINING_BYTES`` of text, a share of the documents of
    about that size takes part, chosen by a hash of the text, but one at least; the driver receives
    gram counts of this bounded sample only.  The number of languages must be small.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sizes = known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.min(order).alias("first")).collect()
    last = F.lit(-1)
    for row in sizes:
        share = int(MAX_TRAINING_BYTES / max(1, row["size"]) * 1_000_003)
        last = F.when(F.col("lang") == row["lang"], max(share, row["first"])).otherwise(last)
    counts = known.where(order <= last) \
        .select("lang", "text").mapInPandas(count_grams, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return ContextTrees(counts.toPandas())


def identify_language(docs: DataFrame, trees: ContextTrees) -> Column:
    """Struct (lang, score) for ``text``: a learned language, or ``und`` with score 0.

    ``und`` stands for null texts, texts without any letter, and all texts when nothing was
    learned.  Equal code lengths resolve to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the training sample

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(text) for text in texts], columns=["lang", "score"])

    return identify(docs["text"])
