"""The parts of the text operators that need no Spark, against brute force and the real libraries."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from staysight.llm.decontamination import Phrases, search_shard
from staysight.llm.language import ORDER, SYMBOLS, ContextTrees, count_grams, grams
from staysight.llm.line_dedup import is_near
from staysight.llm.personal_data import find_spans, luhn, mod97
from staysight.llm.quality import FEATURES, features, fit_ranking
from staysight.llm.simhash import fingerprint, link_tiles
from staysight.llm.spot_signatures import LEAST, edited, likeness, signatures
from staysight.llm.token_count import TokenCounter, read_vocabulary


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", " ", "Hello world, don't we'll I'D", "a<|endoftext|>b<|endoftext|>", "x" * 3000, "ab" * 2000,
             "  \n\n\t a  b ", "12³ ½ 日本語 🎉🎉 é e\u0301", "<|endof", "\x00\x1f"]
    counter, library = TokenCounter(*read_vocabulary(path)), Tokenizer.from_file(path)
    assert [counter(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_nearness_equals_the_full_table(spark):
    rng, rows = random.Random(1), []
    for _ in range(1500):
        a = "".join(rng.choices("abé", k=rng.randrange(70)))
        b = "".join(c for c in a if rng.random() > .03) + "".join(rng.choices("abc", k=rng.randrange(3)))
        rows.append((a, b, distance(a, b)))
    pairs = spark.createDataFrame(rows, "a string, b string, edits int")
    for edits in range(4):
        for row in pairs.withColumn("near", is_near("a", "b", edits)).collect():
            assert row["near"] == (row["edits"] <= min(len(row["a"]), len(row["b"])) // 20 * edits)


def check_search(items, texts, length):
    """Compare one shard's hits with those of every phrase at every place."""
    nothing = pd.DataFrame({"items": [None] * len(texts), "firsts": None, "lasts": None})
    found = search_shard(texts, Phrases(items, length), nothing)
    halves = search_shard(texts, Phrases(items[1::2], length), search_shard(texts, Phrases(items[::2], length), nothing))
    assert found.astype(str).equals(halves.astype(str))
    for text, row in zip(texts, found.itertuples()):
        own, hit, named = text.lower().split(), set(), set()
        for item, phrase in items:
            phrase = re.findall("[a-z0-9]+", phrase.lower())
            for k in range(max(1, len(phrase) - length + 1) if phrase else 0):
                part = phrase[k:k + length]
                for start in range(len(own) - len(part) + 1):
                    if own[start:start + len(part)] == part:
                        hit.update(range(start, start + len(part)))
                        named.add(item)
        assert (row.n_words, row.n_hit, row.items) == (len(own), len(hit), sorted(named))
        assert sum(len(text[s:e].split()) for s, e in zip(row.starts, row.ends)) == len(hit)


def test_phrase_search_equals_brute_force():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(6)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    items = [(str(i), say(rng.choice([0, 1, 2, 4, 5, 9]))) for i in range(12)] + [("twice", "W1, w2 W3-w4"), ("same", "w1 w2 w3 w4")]
    texts = [say(rng.randrange(60)) for _ in range(30)] + ["", "x y z", "é w1 É"]
    check_search(items, texts + [texts[0]] * 5, 4)


@pytest.mark.parametrize("copies", [1, 2, 3, 5, 50])
@pytest.mark.parametrize("size", [1, 4, 10, 12])
def test_phrase_search_in_equal_texts(copies, size):
    passage = " ".join(f"w{i}" for i in range(size))
    for text in (passage, f"x {passage} y", f"{passage} {passage}", " ".join(["w0"] * size)):
        check_search([("1", passage), ("2", text)], [text] * copies, 10)


def test_code_lengths_follow_the_context_tree():
    texts = ["the cat sat on the mat", "then that"]
    counts = pd.concat(count_grams(iter([pd.DataFrame({"lang": "en", "text": texts})]))).groupby(["lang", "gram"], as_index=False).sum()
    trees = ContextTrees(counts)
    seen = [int(g) for text in texts for block in grams(text) for g in block]

    def cost(gram, order):
        """Bits of the last symbol of ``gram`` in its context of ``order`` symbols."""
        if order < 0:
            return np.log2(SYMBOLS)
        tails = [g % SYMBOLS ** (order + 1) for g in seen]
        followers = [t % SYMBOLS for t in tails if t // SYMBOLS == gram % SYMBOLS ** (order + 1) // SYMBOLS]
        n, kinds = followers.count(gram % SYMBOLS), len(set(followers))
        if not followers:
            return cost(gram, order - 1)
        return np.log2((len(followers) + kinds) / n) if n else np.log2((len(followers) + kinds) / kinds) + cost(gram, order - 1)

    for text in ("the hat", "zebra 7", "that cat", "thé 猫"):
        expected = sum(cost(int(g), ORDER) for block in grams(text) for g in block)
        assert trees.code_lengths(text)[0] == pytest.approx(expected, rel=1e-5)
    assert trees.identify("123 !?") == ("und", 0.0) and trees.identify(None) == ("und", 0.0)


def test_personal_data_spans():
    # all addresses and numbers are made up for the test
    text = ("mail a.b@x.org_c@y.example.com, 999.1.2.3 10.0.0.255 card 4111 1111 1111 1111 and 4111 1111 1111 1112 "
            "call +1 (555) 010-9999 iban GB82 WEST 1234 5698 7654 32 ssn 123-45-6789")
    found = [(kind, text[start:end]) for kind, start, end, _ in find_spans(text)]
    assert found == [("email", "a.b@x.org"), ("email", "_c@y.example.com"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("national", "123-45-6789")]
    assert find_spans("order 123-45-6789") == [] == find_spans("")  # no word nearby speaks for it
    assert luhn("79927398713") and not luhn("79927398710") and mod97("GB82WEST12345698765432")
    assert find_spans("9" * 50_000 + "." + "a" * 50_000 + "@") == []


def test_ranking_separates_and_survives_one_label():
    good, bad = features("A quiet sentence about rivers."), features("BUY!!! NOW### NOW### $$$")
    x, y = np.array([good, bad] * 20), np.array([1, 0] * 20)
    scores = fit_ranking(x, y).score(np.array([good, bad]))
    assert scores[0] > 0.5 > scores[1]
    assert (fit_ranking(x, np.ones(40)).score(x) > 0.5).all() and (fit_ranking(x, np.zeros(40)).score(x) < 0.5).all()
    assert fit_ranking(np.empty((0, FEATURES)), np.empty(0)).score(x)[0] > 0.5
    assert features("") == features(" \n") == [0.0] * FEATURES


def test_tile_links_connect_what_is_near():
    rng = np.random.default_rng(3)
    base = rng.integers(-2**62, 2**62, 5)
    a = np.unique(np.concatenate([base, base ^ 1, base ^ 6, base ^ 0b111000]))
    links = pd.concat(link_tiles(iter([pd.DataFrame({"a": [a], "b": [a]})]), 2))
    groups = {int(n): int(n) for n in a}
    root = lambda n: n if groups[n] == n else root(groups[n])
    for u, v in links.itertuples(index=False):
        groups[root(u)] = root(v)
    bits = lambda x, y: bin((int(x) ^ int(y)) & (1 << 64) - 1).count("1")
    reach = {int(n): {int(n)} for n in a}
    for _ in a:
        reach = {n: {int(m) for m in a if any(bits(m, k) <= 2 for k in own)} for n, own in reach.items()}
    assert all((root(n) == root(m)) == (m in reach[n]) for n in reach for m in reach)
    assert fingerprint("", 3) == 0 and fingerprint("One two", 3) == fingerprint("one \n two", 3) != 0


def test_likeness_is_pruned_jaccard():
    rng = random.Random(4)
    for _ in range(500):
        a, b = (frozenset(rng.choices(range(60), k=rng.choice([0, 1, 5, 40]))) for _ in "ab")
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert likeness(a, b) == pytest.approx(exact if exact >= LEAST else 0.0)
    assert signatures("") == frozenset() and len(signatures("word")) == 1
    assert signatures("The red fox and a hen") == signatures("the RED fox, and a hen!")
    assert edited("abcdefgh", "XYZ") == "abcdefXY" and edited("abcdefgh", "X") == "abcdefX"
