"""Secrets, hard negatives and spelling variants against brute force, on made-up rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staysight.llm import spelling
from staysight.llm.negatives import RTree, mine_negatives
from staysight.llm.secrets import Network, find_secrets, labelled_findings, learn_secrets, scan
from staysight.llm.spelling import spelling_variants, words_of

# The three patterns as plainly as possible: every match is found, then checked.
PLAIN = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_secrets_of_known_form_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["token", "TOKEN", "Api_Key", "apikey", "secret", "paſſword", "password", "=", ":", " ", "\n", '"', "'", "é", "AKIA", "AKIAX",
             "0123456789abcdef" * 2, "0123456789abcdef", "ABCDEFGHIJ12345", "x", "-", "abcde", "🎉"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        due = [(kind, *m.span()) for kind, (pattern, check) in PLAIN.items() for m in re.finditer(pattern, text) if check(m)]
        found, runs = scan(text)
        assert found == sorted(due, key=lambda span: (span[1], list(PLAIN).index(span[0])))
        for start, end, known in runs:
            assert known == any(a < end and start < b for _, a, b in due)


def test_the_network_finds_further_secrets(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda n: "".join(rng.choices(letters, k=n))
    key = lambda n: "".join(rng.choices(letters + letters.upper() + "0123456789", k=n))  # made up for the test
    texts = [f"{word(5)} {word(20)} token = {key(30)} {word(6)}" for _ in range(300)]
    texts += [f"see {word(18)}.{word(6)} and {word(25)}" for _ in range(300)] + [None, "", key(50) + "x" * 200_000]
    texts += [f"{word(8)} {key(30)} {word(5)} {word(7)}" for _ in range(50)]
    docs = spark.createDataFrame([(i, text, "a", "b") for i, text in enumerate(texts)], "doc_id long, text string, run string, found string")
    network = learn_secrets(labelled_findings(docs.where("doc_id < 603")))
    rows = [r[0] for r in docs.select(find_secrets(docs, network)).collect()]
    assert all([s["kind"] for s in spans] == ["assign"] for spans in rows[:300])
    assert not any(rows[300:602]) and sum(len(spans) == 1 and spans[0]["kind"] == "learned" for spans in rows[603:]) > 40
    none = learn_secrets(labelled_findings(docs.limit(0)))
    assert docs.limit(0).select(find_secrets(docs, none)).count() == 0
    assert not docs.where("doc_id >= 300").select(F.explode(find_secrets(docs, none))).count()


def test_the_network_learns_from_all_findings(spark, monkeypatch):
    rng = random.Random(8)
    run = lambda letters, n: "".join(rng.choices(letters, k=n))
    # made up for the test: keys of two kinds, many of them very long, and plain words
    rows = [("key ", run("abcdefgh01234567", 1100) if i % 4 else run("XYZ/+", 1500), " end", 1) for i in range(200)]
    rows += [("see ", run("ijklmnopqrstuvw", 24), " end", 0) for _ in range(400)]
    monkeypatch.setattr("staysight.llm.secrets.MAX_LABELLED", 60)
    network = learn_secrets(spark.createDataFrame(rows, "before string, run string, after string, secret int"))
    found = network.probability(network.logits([row[:3] for row in rows])) >= network.threshold
    assert found[:200].mean() > 0.95 and not found[200:].any()


def test_long_windows_are_judged_in_blocks(monkeypatch):
    network, rng = Network(), random.Random(7)
    windows = [("a=", "".join(rng.choices("abc123/", k=n)), end) for n, end in ((16, ""), (500, "."), (17, " x"))]
    whole = network.logits(windows)
    monkeypatch.setattr("staysight.llm.secrets.BLOCK", 7)
    assert np.allclose(whole, network.logits(windows))


def brute_negatives(rows, positives, negatives, percent):
    own, out = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows}, []
    score = lambda a, b: sum(x * y for x, y in zip(own[a][1], own[b][1]))
    ranked = lambda a, same: sorted((-score(a, b), b) for b in own if b != a and (own[a][0] == own[b][0]) == same)
    for a in own:
        if a % 10 == 0:
            for p, positive in ranked(a, True)[:positives]:
                met = [(n, b) for n, b in ranked(a, False) if percent * -p <= 100 * -n <= 100 * -p][:negatives]
                out += [(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(met, 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in {"LEAF": 4, "CHILDREN": 3, "LEAST_SHARD": 60, "BLOCK": 8}.items():
        monkeypatch.setattr(f"staysight.llm.negatives.{name}", value)
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.choice([-.5, 0., .25, .251, .9, 1.3]) for _ in range(rng.choice([6, 6, 6, 4]))]) for i in range(240)]
    odd = [(300, None, [1.0] * 6), (310, 1, None), (320, 1, [1.0, None]), (330, 0, [float("nan")] * 6), (340, 0, [float("inf")]), (None, 0, [1.0])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd + rows[:50]], "vec_id long, label int, embedding array<float>, score string")
    found = mine_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4, 80)
    exact = [(i, label, np.array(vector, np.float32).astype(float)) for i, label, vector in rows]
    assert sorted(map(tuple, found.collect())) == brute_negatives(exact, 3, 4, 80)
    assert mine_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0, 3, 4, 80).count() == 0


def test_boxes_outside_the_window_stay_closed():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(0, 9, (2000, 3)), rng.integers(500, 509, (2000, 3))]).astype(float)
    tree = RTree(np.arange(4000), np.zeros(4000, np.int64), vectors)
    tree.vectors[:2000] = np.nan  # a look into the far half would spoil the scores
    best = tree.search(-1, np.ones(3), 0, True, np.array([1000.0]), np.array([np.inf]), 3)
    assert [score for _, score, _ in best] == sorted(vectors.sum(axis=1))[:-4:-1]


def brute_forms(n, times):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        return a != b and (any(b[:k] + b[k + 1:] == a for k in range(len(b))) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)

    links = {a: sorted((-n[b], b) for b in n if near(a, b)) for a in n}
    form = {a: own[0][1] for a, own in links.items() if own and -own[0][0] >= times * n[a]}
    def root(word):
        return root(form[word]) if word in form else word
    return {a: (form.get(a), root(a), n[a], len(links[a]), n.get(form.get(a))) for a in n}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 16)
    rng, counts = random.Random(9), Counter()
    for _ in range(500):
        counts["".join(rng.choices("aé" if rng.random() < .5 else "aetxñ", k=rng.randrange(2, 7)))] += rng.choice([1, 1, 2, 9, 60])
    counts["x" * 3000] = counts["x" * 3001] = 2
    docs = spark.createDataFrame([(1, " ".join([word] * n), word) for word, n in counts.items()] + [(2, None, ""), (3, "", "")],
                                 "doc_id long, text string, word string")
    due = brute_forms({word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}, 3)
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(words_of(docs), 3, 2, 3).collect()}
    assert found == due and any(form and form != root for form, root, *_ in due.values())
    assert spelling_variants(words_of(docs.limit(0)), 3, 2, 3).count() == 0


def test_only_capital_ascii_letters_are_lowered(spark):
    docs = spark.createDataFrame([(1, "ABC ÀbC's x3Z×Ā")], "doc_id long, text string")
    assert [r["word"] for r in words_of(docs).collect()] == ["abc", "Àbc", "s", "x", "z×"]
