"""Text quality by pairwise ranking (Bradley-Terry).

A document's strength is a weighted sum of surface features.  For a pair of documents of which
one is preferred, the model gives the preferred one the odds exp(strength difference); the
weights are those that make the observed preferences likeliest, which is a logistic regression
on feature differences without an intercept.  The pass mark is a quantile of the strengths: the
share of rejected documents among the labelled ones falls below it.

All labelled documents take part.  They are dealt to blocks, and within a block every document is
compared with all of the other label; only sums over the blocks reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from staysight.llm.labelled import opposed, ranked

MAX_LABELLED = 128  # documents of either label that are compared in one block, about
PENALTY = 1e-3

UPPER = np.zeros(256, bool)
UPPER[ord("A"):ord("Z") + 1] = True
LOWER = np.zeros(256, bool)
LOWER[ord("a"):ord("z") + 1] = True
DIGIT = np.zeros(256, bool)
DIGIT[ord("0"):ord("9") + 1] = True
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
USUAL_MARK = np.zeros(256, bool)
USUAL_MARK[[*b".,;:'\"()-"]] = True
OTHER_MARK = ~(UPPER | LOWER | DIGIT | SPACE | USUAL_MARK)
OTHER_MARK[128:] = False
FEATURES = 9


def features(text: str) -> list[float]:
    """Surface features of a whole text, each between 0 and 1; all 0 for a text without words."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * FEATURES
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = counts[UPPER].sum() + counts[LOWER].sum() + counts[128:].sum() + 1
    n = len(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        float(counts[UPPER].sum() / letters),
        float(min(1.0, counts[OTHER_MARK].sum() / n)),  # symbols a word
        float(min(1.0, counts[USUAL_MARK].sum() / n)),
        float(counts[DIGIT].sum() / len(data)),
        repeats / n,  # words that repeat the word before
        len(set(words)) / n,
        1.0 / (1.0 + np.log1p(n)),
        min(1.0, data.count(b"\n") / n),
        min(1.0, len(data) / n / 20),  # word length
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def feature_vector(texts: pd.Series) -> pd.Series:
    return texts.map(features)


@dataclass
class Ranking:
    """Fitted weights; ``mark`` is the strength that scores 0.5, ``spread`` the scale around it."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    mark: float = 0.0
    spread: float = 1.0

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) / self.scale @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip((self.mark - self.strength(x)) / self.spread, -50, 50)))


def slopes(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gradient and curvature of the logistic loss, summed over all pairs of ``good`` and ``bad``, and the number of pairs."""
    wins = 1 / (1 + np.exp(-np.clip((good @ weights)[:, None] - bad @ weights, -50, 50)))
    loses, doubt = 1 - wins, wins * (1 - wins)
    gradient = loses.sum(axis=0) @ bad - loses.sum(axis=1) @ good
    mixed = good.T @ doubt @ bad
    curvature = good.T * doubt.sum(axis=1) @ good + bad.T * doubt.sum(axis=0) @ bad - mixed - mixed.T
    return np.array([*gradient, *curvature.ravel(), wins.size])


def fit_weights(total: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Newton's method on the logistic loss; ``total`` gives the sum of all ``slopes`` for some weights."""
    weights = np.zeros(FEATURES)
    for _ in range(50):
        sums = total(weights)
        gradient, curvature = sums[:FEATURES] / sums[-1], sums[FEATURES:-1].reshape(FEATURES, FEATURES) / sums[-1]
        step = np.linalg.solve(curvature + PENALTY * np.eye(FEATURES), gradient + PENALTY * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def one_sided(good: int, bad: int) -> Ranking:
    """With one label only there is no preference to learn: all weights are 0, and every document scores
    just above 0.5 (only label 1 seen, or no labels) or just below it (only label 0 seen).
    """
    return Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 1e-3 if bad and not good else -1e-3)


def pass_mark(below: float, above: float, share: float) -> float:
    """The quantile that leaves the ``share`` of rejected documents under it, between the strengths on both sides."""
    return float(below + (above - below) * (1 - share))


def fit_ranking(x: np.ndarray, y: np.ndarray) -> Ranking:
    """Fit to labelled feature rows in memory: every row labelled 1 is preferred to every row labelled 0."""
    good, bad = x[y == 1], x[y == 0]
    if not len(good) or not len(bad):
        return one_sided(len(good), len(bad))
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    fitted = Ranking(center, scale, fit_weights(lambda weights: slopes((good - center) / scale, (bad - center) / scale, weights)))
    strengths = np.sort(fitted.strength(x))
    fitted.mark = pass_mark(*strengths[len(bad) - 1:len(bad) + 1], len(bad) / len(x))
    fitted.spread = float(strengths.std()) / 4 + 1e-6
    return fitted


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> Ranking:
    """Fit on all documents where ``usable`` holds that have a label 0 or 1 in ``labels`` (doc_id, quality).

    Ids without a document, null ids and null labels are left out; contradicting labels of one id
    both count.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    # features are taken before the join, so that no text is moved
    rows = docs.where(usable).select("doc_id", feature_vector(F.coalesce("text", F.lit(""))).alias("x")) \
        .join(marked, "doc_id").checkpoint()
    x = [F.col("x")[k] for k in range(FEATURES)]
    bad, good, *moments = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    if not good or not bad:
        return one_sided(good, bad)
    center, scale = np.array(moments[:FEATURES]), np.array(moments[FEATURES:]) + 1e-6
    blocks = opposed(rows, "doc_id", "x", MAX_LABELLED).checkpoint()
    names = [f"s{k}" for k in range(FEATURES * (FEATURES + 1) + 1)]

    def total(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([slopes((np.stack(ones) - center) / scale, (np.stack(zeros) - center) / scale, weights)
                                    for zeros, ones in zip(batch["zeros"], batch["ones"])], columns=names)

        sums = blocks.mapInPandas(add, ", ".join(f"{name} double" for name in names))
        return np.array(sums.agg(*map(F.sum, names)).first())

    fitted = Ranking(center, scale, fit_weights(total))
    strength = sum(((x[k] - float(center[k])) * float(fitted.weights[k] / scale[k]) for k in range(FEATURES)), F.lit(0.0))
    strengths = rows.select(strength.alias("strength"))
    fitted.mark = pass_mark(*ranked(strengths, [bad - 1, bad]), bad / (bad + good))
    fitted.spread = strengths.agg(F.stddev_pop("strength")).first()[0] / 4 + 1e-6
    return fitted


def score_quality(docs: DataFrame, ranking: Ranking) -> Column:
    """The score of ``text``, 0 to 1; 0.5 is the pass mark.  A null text counts as empty.

    An empty text has all features 0 and gets the score that these give.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([features(text) for text in texts]).reshape(-1, FEATURES)
        return pd.Series(ranking.score(x))

    return score(F.coalesce(docs["text"], F.lit("")))
