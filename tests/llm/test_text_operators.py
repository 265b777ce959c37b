"""The text operators on small tables with nulls, repeated rows, ties and clashing columns."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from staysight.llm import quality, queries
from staysight.llm.components import connected_components
from staysight.llm.decontamination import remove_benchmark, with_hits
from staysight.llm.language import identify_language, learn_languages
from staysight.llm.line_dedup import indexed, remove_repeated_lines, repeated_lines
from staysight.llm.mixing import mix_sources, mixture
from staysight.llm.personal_data import personal_data
from staysight.llm.quality import learn_quality, score_quality
from staysight.llm.simhash import keep_first, near_duplicates
from staysight.llm.spot_signatures import compare_neighbours
from staysight.llm.tiles import tile_pairs
from staysight.llm.token_count import count_tokens
from staysight.llm.url_filter import Rule, filter_urls
from tests.conftest import data_dir

LONG = " ".join(f"word{i}" for i in range(60_000))
LINE = "This line stands in several documents of the corpus."
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, content string, hits string, "
          "repeated string, mix string, copy string, goal string, key string")


def table(spark, rows):
    """Documents (doc_id, text, lang, source) with further columns named like those the operators use."""
    return spark.createDataFrame([(*row, len(row[1] or ""), *"abcdefg") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [
        (1, f"First text.\n{LINE}\nIts own last line, with a few words.", "en", "a"), (2, None, None, None),
        (3, "", "en", "a"), (4, LONG, "en", "b"), (5, f"Another text.\n{LINE}\nSome other words in its last line.", "en", "b"),
        (5, f"Another text.\n{LINE}\nSome other words in its last line.", "en", "b"), (None, "no id at all", "de", None),
        (6, f"  {LINE[:-1]}!", "en", None), (7, "...", None, "a")]).cache()


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def by_id(df):
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def test_counts_and_spans(odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = by_id(count_tokens(odd, path, 1024))
    assert counts[2] == {"doc_id": 2, "n_bytes": 0, "n_tokens": 0, "over_limit": False} and counts[4]["over_limit"]
    assert count_tokens(odd, path, 1).count() == 9 and count_tokens(none, path, 1).count() == 0
    assert odd.select(F.sum(F.size(personal_data(odd)))).first()[0] == 0
    assert none.select(personal_data(none)).count() == 0


def test_learned_scores(spark, odd, none):
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (9, 0), (None, 1), (5, None)], "doc_id long, quality int")
    for docs, marks in ((odd, labels), (odd, labels.limit(0)), (none, labels)):
        ranking = learn_quality(docs, marks, F.lit(True))
        assert all(0 <= r[0] <= 1 for r in odd.select(score_quality(odd, ranking)).collect())
    found = odd.select("doc_id", identify_language(odd, learn_languages(odd, F.lit(True))).alias("x")).select("doc_id", "x.*")
    assert {k: v["lang"] for k, v in by_id(found).items()} == {1: "en", 2: "und", 3: "und", 4: "en", 5: "en", None: "de", 6: "en", 7: "und"}
    nothing = learn_languages(none, F.lit(True))
    assert {r[0] for r in odd.select(identify_language(odd, nothing)["lang"]).collect()} == {"und"}


def test_languages_in_other_scripts_and_of_few_texts(spark, monkeypatch):
    rng = random.Random(11)  # made-up words, each language with letters and endings of its own
    scripts = {"ru": ("абвгдежзик", "ый"), "uk": ("абвгдежзик", "ій"), "el": ("αβγδεζηθικ", "ος"), "ja": ("あいうえおかきくけこ", "です"), "zh": ("的一是不了人我在有他", "们")}
    say = lambda lang: " ".join("".join(rng.choices(scripts[lang][0], k=4)) + scripts[lang][1] for _ in range(30))
    docs = table(spark, [(i, say(lang), lang, "a") for i, lang in enumerate(list(scripts) * 60)] + [(999, "xyz " * 5000, "long", "a")])
    monkeypatch.setattr("staysight.llm.language.MAX_TRAINING_BYTES", 6000)
    found = docs.select("lang", identify_language(docs, learn_languages(docs, F.lit(True)))["lang"].alias("found")).collect()
    assert sum(r["lang"] == r["found"] for r in found) > 0.97 * len(found) and found[-1]["found"] == "long"


def test_pass_mark_keeps_the_share_of_all_labels(spark, monkeypatch):
    rng = random.Random(4)  # made-up texts whose labels have nothing to do with them
    texts = [" ".join(rng.choices(["a", "Bc", "def,", "12", "#", "ghijkl"], k=rng.randrange(5, 60))) for _ in range(3000)]
    docs = table(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3000)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "MAX_LABELLED", 200)
    passed = docs.select(F.avg((score_quality(docs, learn_quality(docs, labels, F.lit(True))) >= 0.5).cast("int"))).first()[0]
    assert 0.84 < passed < 0.96


def test_quality_learns_from_every_label(spark):
    # 24,000 labelled documents, of which one label has few; the moments are those of all
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.expr("concat('Plain words ', id, if(id % 40 = 0, ' ### $$$', ''))").alias("text"))
    ranking = learn_quality(docs, docs.select("doc_id", F.expr("int(doc_id % 40 > 0)").alias("quality")), F.lit(True))
    x = np.array([quality.features(r["text"]) for r in docs.collect()])
    assert np.allclose(ranking.center, x.mean(axis=0), rtol=1e-9)
    assert (ranking.score(x) < 0.5).sum() == 600


def test_repeated_lines(odd, none):
    # document 6 has the line with another last character, document 5 stands twice
    assert {r["doc_id"]: r["repeated"] for r in repeated_lines(odd, 1).collect()} == {5: [1], 6: [0]}
    kept = by_id(remove_repeated_lines(odd, 1))
    assert kept[5]["text"] == "Another text.\nSome other words in its last line." and 6 not in kept
    assert set(kept) == {1, 2, 3, 4, 5, None, 7} and kept[4]["text"] == LONG and kept[2]["text"] is None
    assert remove_repeated_lines(odd, 1).columns == odd.columns
    assert remove_repeated_lines(none, 1).count() == 0


def test_documents_keep_their_own_short_lines(spark):
    docs = table(spark, [(1, LINE, "en", "a"), (2, f"Red sky,\nstill sea.\n{LINE}", "en", "a"), (3, f"\n{LINE}\n \n", "en", "a")])
    assert {k: v["text"] for k, v in by_id(remove_repeated_lines(docs, 1)).items()} == {1: LINE, 2: "Red sky,\nstill sea."}


def test_short_lines_repeat_if_equal(spark):
    docs = table(spark, [(1, "Home\n\nOne text.", "en", "a"), (2, " Home\n\nTwo texts.", "en", "a"), (3, "Home!\n\nHome", "en", "a")])
    assert {r["doc_id"]: r["repeated"] for r in repeated_lines(docs, 1).collect()} == {2: [0], 3: [2]}


def test_edits_grow_with_the_length_of_lines(spark):
    rng, rows = random.Random(3), []
    for i in range(0, 400, 2):  # made-up lines, each with a copy that has all the edits allowed, spread evenly
        line = "".join(rng.choices("abcdefghé", k=rng.randrange(20, 700)))
        edits, copy = len(line) // 20, list(line)
        for k in range(edits):
            copy[(k + 1) * len(line) // (edits + 1)] = "Z"
        rows += [(i, line, "en", "a"), (i + 1, "".join(copy), "en", "a")]
    word = "The ferry to the island leaves at nine, and whoever comes late has to wait for the {} boat, which sails only after the mail and the bread for the whole village have been taken on board, on some days not before noon."
    rows += [(1000, word.format("second"), "en", "a"), (1001, word.format("other"), "en", "a"), (1002, word.format("second")[:150], "en", "a")]
    found = {r["doc_id"] for r in repeated_lines(table(spark, rows), 1).collect()}
    assert found == {*range(1, 400, 2), 1001}


def test_index_of_lines_is_not_much_larger_than_their_text(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh ijklm", k=rng.randrange(64, 700))) for _ in range(300)]
    lines = spark.createDataFrame(list(enumerate(texts)), "line long, rest string")
    packed = indexed(lines, 1).agg(F.sum(F.length("passages"))).first()[0]
    assert packed < 1.4 * sum(map(len, texts))


def test_large_groups_of_lines_are_split(spark):
    opening = "A long common opening that very many lines of this table share, "
    names = [f"{a}{b}{c}" * 4 for a in "abcdef" for b in "ghijkl" for c in "mnopqr"]
    docs = table(spark, [(i, opening + name, "en", "a") for i, name in enumerate(names)]
                 + [(1000, opening + names[7] + "x", "en", "a"), (1001, opening + "z" + names[100], "en", "a")])
    assert {r["doc_id"] for r in repeated_lines(docs, 1).collect()} == {1000, 1001}


def test_near_duplicates(odd, none):
    found = by_id(near_duplicates(odd, 3, 2))
    assert found[3]["component_id"] == found[2]["component_id"] == 2 and found[3]["fingerprint"] == 0
    assert found[5]["component_id"] == 5 and found[None]["component_id"] is None
    kept = keep_first(odd, 3, 2)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 4, 5, 6, 7] and kept.columns == odd.columns
    assert near_duplicates(none, 3, 2).count() == keep_first(none, 3, 2).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("staysight.llm.simhash.TILE", 4)
    monkeypatch.setattr("staysight.llm.tiles.TASK_WORK", 200_000)
    rng = random.Random(12)
    start, prints = rng.getrandbits(64), {}
    for i in range(300):  # made-up fingerprints, most of them in one crowded cell
        a, b = (1 << k for k in rng.sample(range(16), 2))
        prints[i] = start ^ a ^ b ^ (rng.getrandbits(64) if i % 3 == 0 else 0)
    monkeypatch.setattr("staysight.llm.simhash.simhash", lambda docs, length: F.col("n_chars"))
    signed = {i: value - (value >> 63 << 64) for i, value in prints.items()}
    docs = spark.createDataFrame([(i, None, value) for i, value in signed.items()], "doc_id long, text string, n_chars long")
    root = {i: i for i in prints}
    for _ in prints:  # the lowest id spreads over links
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == root:
            break
        root = new
    found = near_duplicates(docs, 3, 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root and len(set(root.values())) > 50
    pairs = tile_pairs(docs.select("n_chars", F.lit(0).alias("cell")), ["cell"], F.col("n_chars"), 4, [(0,)])
    busy = pairs.select(F.spark_partition_id()).groupBy("SPARK_PARTITION_ID()").count().collect()
    assert len(busy) > 20 and sum(r["count"] for r in busy) > 2000


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_mixture(odd, none):
    mixed, plan = mixture(odd, [5, 2, 1], 1.5, 2)
    rows = mixed.select("doc_id", "source", plan.alias("plan")).select("doc_id", "source", "plan.*").collect()
    targets = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert len(rows) == 9 and sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(t <= 2 * s for s, t in targets.values()) and all(r["copies"] <= 2 for r in rows)
    taken = mix_sources(odd, [5, 2, 1], 1.5, 2)
    assert taken.columns == odd.columns and taken.count() == sum(r["copies"] for r in rows)
    assert mix_sources(none, [1], 1.5, 2).count() == 0


def test_neighbours(odd, none):
    rows = compare_neighbours(odd).collect()
    assert len(rows) == 9 and compare_neighbours(none).count() == 0
    found = {r["doc_id"]: r for r in rows}
    assert found[2]["near_next"] == 1.0 and found[2]["n_chars"] == 0  # an empty text follows a null
    assert sorted(r["near_next"] for r in rows if r["doc_id"] == 5)[-1] == 1.0  # the repeated row
    assert found[4]["near_edited"] > 0.5


def test_benchmark(spark, odd, none):
    items = spark.createDataFrame([(1, "stands in several DOCUMENTS"), (2, None), (3, ""), (None, "first text"), (4, "no id at all")],
                                  "item_id long, text string")
    marked, hits = with_hits(odd, items, 4)
    found = {r["doc_id"]: r["hits"] for r in marked.select("doc_id", hits.alias("hits")).collect()}
    assert found[1]["n_hit"] == 4 and found[1]["items"] == ["1"] and found[4]["n_hit"] == 0 and found[2]["n_words"] == 0
    cut = by_id(remove_benchmark(odd, items, 4))
    assert None not in cut and cut[6]["text"] == "  This line   of the corpus!" and cut[4]["text"] == LONG
    assert remove_benchmark(none, items, 4).count() == 0 and remove_benchmark(odd, items.limit(0), 4).count() == 9


def test_a_benchmark_in_parts_gives_the_same_hits(spark, odd):
    words = LINE.split()
    items = spark.createDataFrame([(i, " ".join(words[i:i + 5])) for i in range(6)] + [(9, "text in its"), (9, "a few words")],
                                  "item_id long, text string")
    found = [marked.select("doc_id", hits.alias("hits")).collect() for marked, hits in
             (with_hits(odd, items, 4, part_bytes) for part_bytes in (1_000_000, 60))]
    assert sorted(found[0], key=str) == sorted(found[1], key=str) and any(r["hits"]["n_hit"] > 5 for r in found[0])


@pytest.mark.parametrize("size", [4, 12])
def test_documents_that_share_one_passage(spark, size):
    passage = " ".join(f"w{i}" for i in range(size))
    docs = table(spark, [(i, f"start {i}x {passage} end", "en", "a") for i in range(30)]).coalesce(1)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    marked, hits = with_hits(docs, items, 10)
    assert {r[0] for r in marked.select(hits["n_hit"]).collect()} == {size}
    assert {v["text"].split()[2] for v in by_id(remove_benchmark(docs, items, 10)).values()} == {"end"}


def test_url_rules(spark):
    urls = [(1, "HTTP://A.Example.ORG/es/1?x"), (2, "http://example.org/en/17"), (3, "http://badexample.org/es/"),
            (4, None), (5, "no scheme"), (6, "http://net.example.net"), (6, "http://net.example.net"), (None, "x://org#/a")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]
    rows = filter_urls(pages, rules).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert len(rows) == 8 and {r["verdict"] for r in rows} <= {"allow", "block"}
    assert found == {1: ("a.example.org", "/es/1", "example.org/es/"), 2: ("example.org", "/en/17", "example.org/en/1"),
                     3: ("badexample.org", "/es/", "org/"), 4: ("", "", None), 5: ("", "", None),
                     6: ("net.example.net", "", None), None: ("org", "", None)}
    assert {r["verdict"] for r in filter_urls(pages, []).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang") \
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left")
    quality = queries.document_quality(spark, folder).where("held_out").join(truth.where("quality IS NOT NULL"), "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    language = queries.document_language(spark, folder).where("held_out").join(truth, "doc_id")
    assert language.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
