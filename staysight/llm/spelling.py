"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one into the other.  Such
words differ by at most one in length, and the vectors of their letter counts by a squared distance
of two at most.  Words are therefore compared in blocks of equal length against blocks of the same
or the next length: one matrix product gives the squared distances of a whole block pair, and only
pairs within two are verified character by character.

Blocks are further parted by how many characters fall into two classes, since one edit changes
either count by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.llm.columns import broadcast_small
from staysight.llm.tiles import tile_pairs

BLOCK = 2048  # words in a block
LETTERS = 32  # columns of the letter counts; characters 32 apart share one, which only adds pairs to verify
CLASSES = "aeiou", "lnrst"
# How length and class counts can differ by one edit, each pair of blocks once.
STEPS = [(0, 0, 0), (0, 0, 1), (0, 1, -1), (0, 1, 0), (1, 0, 0), (1, 0, 1), (1, 1, 0)]
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

NEAR = pa.schema({"word": pa.string(), "n_near": pa.int64(), "form": pa.string(), "form_n": pa.int64()})


def characters(words: np.ndarray) -> np.ndarray:
    """The code points of words of equal length, one word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(chars: np.ndarray) -> np.ndarray:
    cells = np.arange(len(chars))[:, None] * LETTERS + chars % LETTERS
    return np.bincount(cells.ravel(), minlength=len(chars) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def within_two(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose letter counts have a squared distance of at most two."""
    x, y = letter_counts(a), letter_counts(b)
    squares = lambda m: (m * m).sum(axis=1, keepdims=True)
    one = lambda m: np.ones((len(m), 1), np.float32)
    distance = np.hstack([-2 * x, squares(x), one(x)]) @ np.hstack([y, one(y), squares(y)]).T
    return np.divmod(np.flatnonzero(distance < 2.5), len(b))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` differs by exactly one edit from the row of ``b``; rows of b are as long or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks and each of their words: the near words in the other block, counted, and the foremost.

    Blocks list (-n, word) in order, so the foremost has the largest n, then the smallest word.
    """
    for batch in batches:
        for blocks in zip(batch["a"], batch["b"]):
            (n, words), (m, others) = sorted(([column.to_numpy(zero_copy_only=False) for column in block.values.flatten()]
                                              for block in blocks), key=lambda block: len(block[1][0]))
            a, b = characters(words), characters(others)
            i, j = within_two(a, b)
            near = one_edit(a[i], b[j])
            i, j = i[near], j[near]
            yield foremost(words, others, m, i, j)
            if blocks[0] != blocks[1]:
                yield foremost(others, words, n, j, i)


def foremost(words: np.ndarray, others: np.ndarray, less: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Rows of ``NEAR`` for those of ``words`` that are near ``others``; i and j number the near pairs."""
    first = np.full(len(words), len(others))
    np.minimum.at(first, i, j)
    times = np.bincount(i, minlength=len(words))
    met = np.flatnonzero(times)
    return pa.RecordBatch.from_arrays([words[met], times[met], others[first[met]], -less[first[met]]], schema=NEAR)


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``text``, with A-Z in lower case."""
    plain = F.octet_length("run") == F.length("run")  # ASCII alone, where lower() changes A-Z only
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run")) \
        .select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def spelling_variants(words: DataFrame, least_letters: int, least_times: int, times: int) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of the different ``words`` (a ``word`` a row).

    Words of fewer than ``least_letters`` characters or ``least_times`` rows (n) are left out, as are nulls.

    ``form`` is the near word of largest n (the smallest in code-point order where several have
    it), if it occurs at least ``times`` times as often as the word; else null, as ``form_n``.
    ``root`` is the word reached by following forms to the last, or the word itself.  With
    ``times`` over 1 forms never lead back.
    """
    words = words.where(F.length("word") >= max(1, least_letters)).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_times).checkpoint()
    size = lambda letters: F.length("word") - F.length(F.translate("word", letters, ""))
    cells = words.select("word", "n", F.length("word").alias("length"), *(size(c).alias(f"class{k}") for k, c in enumerate(CLASSES)))
    item = F.struct((-F.col("n")).alias("less"), "word")
    near = tile_pairs(cells, ["length", "class0", "class1"], item, BLOCK, STEPS) \
        .mapInArrow(near_in_blocks, "word string, n_near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    found = words.join(best, "word", "left")
    formed = -F.col("best.less") >= times * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.form")).alias("form"),
                         F.when(formed, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """``links`` (word, root) with the last word of each chain as root; every round doubles the steps taken."""
    while True:
        links = links.checkpoint()
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(broadcast_small(further), "root", "left_semi").isEmpty():
            return links
        links = links.join(broadcast_small(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
