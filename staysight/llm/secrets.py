"""Secrets in texts: passwords, access keys and tokens that should not have been published.

Three patterns find secrets of known form:

========  =======================================================  ===========================
kind      pattern                                                  check
========  =======================================================  ===========================
assign    password, secret, token or API key, = or :, and a value  value of 6 characters or more
access    AKIA, capital letters and digits                         20 characters or more
hex       hexadecimal digits                                       24 or more
========  =======================================================  ===========================

A small convolutional network judges every other long run of key characters (kind ``learned``)
by the run and the text around it: each filter slides over the characters, its strongest response
before, inside and after the run is kept, and a weighted sum of these gives the score.  It is
trained on all labelled findings, dealt to blocks: every block trains its own copy for some steps,
then the copies are averaged and go on from there.  A fifth of the findings is left out of this;
on them scores are calibrated, and the threshold is the highest that still finds ``LEAST_RECALL``
of the secrets among them.
"""

from __future__ import annotations

from collections.abc import Iterator
import copy
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staysight.llm.labelled import opposed, packed, ranked

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
WORDS = "passw", "secret", "token", "api"  # one of these stands in every assignment, in lower case
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
KINDS = ("assign", "access", "hex", "learned")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

CONTEXT = 24  # characters before and after a candidate
FILTERS, WIDTH = 16, 5
MAX_LABELLED = 5000  # findings of either label in a block, about
STEPS, ROUND, BATCH, RATE = 300, 30, 128, 0.02  # copies are averaged after each round of steps
LEAST_RECALL = 0.98
BLOCK = 1 << 16  # characters whose responses are held at once

# Letters keep a code each, digits share one, marks that occur in keys and assignments have their own.
CODES = {c: k for k, c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ \"':=+/_.-", 1)}
CODE = np.array([CODES.get(chr(c), len(CODES) + 1 if chr(c).isdigit() else 0) for c in range(128)], np.uint8)
SYMBOLS = len(CODES) + 2


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, bool]]]:
    """(kind, start, end) of the secrets of known form, by start, then kind, and (start, end, known) of all
    long runs of key characters, ``known`` if such a secret overlaps.
    """
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    lower = text.lower()
    found = []
    if any(word in lower for word in WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    # the other two kinds are made of key characters and long enough to lie inside such a run
    found += [("access", *m.span()) for run in runs for m in ACCESS.finditer(text, *run)]
    found += [("hex", *m.span()) for run in runs for m in HEX.finditer(text, *run)]
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    judged, k, reach = [], 0, 0
    for start, end in runs:
        while k < len(found) and found[k][1] < end:
            reach = max(reach, found[k][2])
            k += 1
        judged.append((start, end, reach > start))
    return found, judged


def window(text: str, start: int, end: int) -> tuple[str, str, str]:
    """The text before a candidate, itself, and the text after it."""
    return text[max(0, start - CONTEXT):start], text[start:end], text[end:end + CONTEXT]


class Network:
    """Filters over ``WIDTH`` characters, the strongest response of each in three places, and a logistic unit."""

    def __init__(self):
        rng = np.random.default_rng(0)
        self.filters = rng.normal(0, 0.3, (WIDTH, SYMBOLS, FILTERS))
        self.offset = np.zeros(FILTERS)
        self.weights = rng.normal(0, 0.3, (3, FILTERS))
        self.bias = np.zeros(1)
        self.mean, self.square = ([np.zeros_like(w) for w in self.weighted()] for _ in range(2))  # of past gradients
        self.slope, self.shift, self.threshold = 1.0, 0.0, np.inf  # of the calibrated probability

    def weighted(self) -> list[np.ndarray]:
        return [self.filters, self.offset, self.weights, self.bias]

    def state(self) -> list[np.ndarray]:
        """All that training changes."""
        return [*self.weighted(), *self.mean, *self.square]

    @staticmethod
    def encode(windows: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all characters, with a blank before and after each window, and where the three parts begin."""
        parts = [part for before, own, after in windows for part in (" " + before, own, after + " ")]
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        return CODE[np.where(chars < 128, chars, 0)], np.cumsum([0, *map(len, parts[:-1])])

    def respond(self, codes: np.ndarray) -> np.ndarray:
        """Responses of all filters at the characters that have ``WIDTH`` // 2 others on both sides."""
        n = len(codes) - WIDTH + 1
        return sum(self.filters[k][codes[k:k + n]] for k in range(WIDTH))

    def strongest(self, codes: np.ndarray, starts: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in every part, and with ``places`` where it is; gathered block by block."""
        strongest, at = np.full((len(starts), FILTERS), -np.inf), np.zeros((len(starts), FILTERS), np.int64)
        padded = np.pad(codes, WIDTH // 2)
        for block in range(0, len(codes), BLOCK):
            responses = self.respond(padded[block:block + BLOCK + WIDTH - 1])
            first, last = np.searchsorted(starts, [block, block + len(responses) - 1], "right") - 1
            inside = np.maximum(starts[first:last + 1] - block, 0)
            own = np.maximum.reduceat(responses, inside)
            if places:
                part = np.repeat(np.arange(len(inside)), np.diff([*inside, len(responses)]))
                row, column = np.nonzero(responses == own[part])
                here = at[first:last + 1].copy()
                here[part[row], column] = row + block
                at[first:last + 1] = np.where(own > strongest[first:last + 1], here, at[first:last + 1])
            strongest[first:last + 1] = np.maximum(own, strongest[first:last + 1])
        return strongest, at

    def logits(self, windows: list[tuple[str, str, str]]) -> np.ndarray:
        """Scores of the windows."""
        if not windows:
            return np.zeros(0)
        active = np.maximum(self.strongest(*self.encode(windows))[0] + self.offset, 0).reshape(-1, 3, FILTERS)
        return np.einsum("npf,pf->n", active, self.weights) + self.bias[0]

    def gradients(self, windows: list[tuple[str, str, str]], secret: np.ndarray) -> list[np.ndarray]:
        """Of the logistic loss, for filters, offset, weights and bias."""
        codes, starts = self.encode(windows)
        strongest, at = self.strongest(codes, starts, places=True)
        active = np.maximum(strongest + self.offset, 0).reshape(-1, 3, FILTERS)
        logits = np.einsum("npf,pf->n", active, self.weights) + self.bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - secret) / len(secret)
        back = (error[:, None, None] * self.weights * (active > 0)).reshape(-1, FILTERS)
        padded, filters = np.pad(codes, WIDTH // 2), np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (padded[at + k], np.arange(FILTERS)), back)
        return [filters, back.sum(axis=0), np.einsum("n,npf->pf", error, active), error.sum(keepdims=True)]

    def train(self, windows: list[tuple[str, str, str]], secret: np.ndarray, done: int, steps: int) -> None:
        """Minimize the logistic loss with Adam, for ``steps`` steps after ``done`` others.

        Both labels take equal part in every batch, and their findings take turns.  Every other
        window gets the text around another one, so that the run itself is learned too.
        """
        rng = np.random.default_rng(done)
        sides = [np.random.default_rng(1).permutation(np.flatnonzero(secret == label)) for label in (0, 1)]
        for step in range(done + 1, done + steps + 1):
            turn = np.arange((step - 1) * BATCH // 2, step * BATCH // 2)
            rows = np.concatenate([np.take(side, turn, mode="wrap") for side in sides])
            around = np.where(np.arange(BATCH) % 2, rows, rng.permutation(rows))
            batch = [(windows[a][0], windows[row][1], windows[a][2]) for row, a in zip(rows, around)]
            for w, m, s, g in zip(self.weighted(), self.mean, self.square, self.gradients(batch, secret[rows])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, judged: DataFrame) -> None:
        """Fit slope and shift of the probability to ``judged`` (secret, logit) and set the threshold."""
        start = point = np.array([1.0, 0.0])
        logit, secret, least, step = F.col("logit"), F.col("secret"), np.inf, np.zeros(2)
        for _ in range(50):  # Newton's method; a step that does not improve the fit is halved
            score = float(point[0]) * logit + float(point[1])
            chance = 1 / (1 + F.exp(-score))
            error, doubt = chance - secret, chance * (1 - chance)
            loss = F.greatest(score, F.lit(0.0)) - secret * score + F.log1p(F.exp(-F.abs(score)))
            sums = judged.agg(*map(F.sum, (loss, error * logit, error, doubt * logit * logit, doubt * logit, doubt))).first()
            # the last term keeps the fit finite where a score parts the labels
            loss = sums[0] + ((point - start) ** 2).sum() / 2
            if loss > least:
                step = step / 2
            else:
                best, least = point, loss
                step = -np.linalg.solve(np.array([[sums[3] + 1, sums[4]], [sums[4], sums[5] + 1]]), np.array(sums[1:3]) + point - start)
            if np.abs(step).max() < 1e-6:
                break
            point = best + step
        self.slope, self.shift = map(float, best)
        own = judged.where("secret = 1").select("logit")
        place = int((1 - LEAST_RECALL) * own.count())
        lowest = ranked(own.select((self.slope * logit).alias("score")), [place])[0] / self.slope
        self.threshold = float(self.probability(np.array([lowest]))[0])

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -500, 500)))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """(before, run, after, secret) of all candidates in ``text``, labelled by whether a pattern knows them."""
    @F.pandas_udf("array<struct<before:string,run:string,after:string,secret:int>>")
    def label(texts: pd.Series) -> pd.Series:
        return pd.Series([[(*window(text, start, end), int(known)) for start, end, known in scan(text)[1]]
                          for text in texts])

    return docs.where("text IS NOT NULL").select(F.explode(label("text")).alias("found")).select("found.*")


def learn_secrets(findings: DataFrame) -> Network:
    """A network trained and calibrated on ``findings`` (before, run, after, secret).

    All different runs take part, each once; a fifth of them only in the calibration.  With fewer
    than ten of either label, or none to calibrate on, the network reports nothing.
    """
    window = F.struct("before", "run", "after").alias("window")
    rows = findings.groupBy("run").agg(F.min(F.struct("before", "after", "secret")).alias("first")).select("run", "first.*") \
        .select("run", window, F.col("secret").alias("label"), (F.pmod(F.xxhash64("run", F.lit(11)), F.lit(5)) == 0).alias("aside")).checkpoint()
    counts = {(r["label"], r["aside"]): r["count"] for r in rows.groupBy("label", "aside").count().collect()}
    network = Network()
    if len(counts) < 4 or min(counts[label, False] + counts[label, True] for label in (0, 1)) < 10:
        return network

    blocks = opposed(rows.where("NOT aside"), "run", "window", MAX_LABELLED).checkpoint()
    blocks = blocks.repartition(blocks.count()).rdd
    for done in range(0, STEPS, ROUND):
        def improve(block: Row) -> tuple[int, list[np.ndarray]]:
            own = copy.deepcopy(network)
            own.train(block["zeros"] + block["ones"], np.repeat([0, 1], [len(block["zeros"]), len(block["ones"])]), done, ROUND)
            return 1, own.state()

        copies, total = blocks.map(improve).treeReduce(lambda a, b: (a[0] + b[0], [x + y for x, y in zip(a[1], b[1])]))
        for part, summed in zip(network.state(), total):
            part[...] = summed / copies

    def judge(group: Row) -> Iterator[tuple[int, float]]:
        """Logits of the findings as they stand, and with the text around another, as in training."""
        windows, secret = [found["window"] for found in group["found"]], [found["label"] for found in group["found"]]
        others = np.random.default_rng(2).permutation(len(windows))
        mixed = [(windows[a][0], own[1], windows[a][2]) for own, a in zip(windows, others)]
        return zip(secret * 2, network.logits(windows + mixed).tolist())

    aside = rows.where("aside").withColumn("found", F.struct("window", "label"))
    groups = packed(aside, "run", "found", -(-(counts[0, True] + counts[1, True]) // MAX_LABELLED), "found")
    network.calibrate(groups.rdd.flatMap(judge).toDF("secret int, logit double").checkpoint())
    return network


def find_secrets(docs: DataFrame, network: Network) -> Column:
    """Array of (kind, start, end, score) over the whole ``text``, by start, then kind; empty for null and empty texts.

    Offsets count characters.  Secrets of known form have score 1 and are always given; those of
    one kind never overlap, those of different kinds may.  Runs that they overlap are not judged again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        scanned = [scan(text) for text in texts]
        open_ = [(row, start, end) for row, (_, runs) in enumerate(scanned) for start, end, known in runs if not known]
        scores = shared.value.probability(shared.value.logits([window(texts[row], start, end) for row, start, end in open_]))
        found = [[(*span, 1.0) for span in spans] for spans, _ in scanned]
        for (row, start, end), score in zip(open_, scores):
            if score >= shared.value.threshold:
                found[row].append(("learned", start, end, float(score)))
        return pd.Series([sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))) for spans in found])

    return find(F.coalesce(docs["text"], F.lit("")))
