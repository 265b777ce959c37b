"""Hosts that appear under several ids, found by what their records have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staysight.operators.staging import stg_hosts

EVIDENCE = ["same_day", "same_rate", "same_flag", "shared_place"]
ROUNDS = 50  # learning settles long before
LEAST_CHANCE = 0.5  # a pair is one host if that is likelier than not


def match_chances(patterns: list[Row], by_accident: dict[str, float]) -> list[float]:
    """Chance that the pairs of each pattern are one host, learned without examples.

    A pattern says which evidence agrees (NULL: unknown, which counts for nothing) in ``pairs``
    pairs.  How often evidence agrees between different hosts is given; how often it agrees
    for one host, and how many pairs are one, is estimated by expectation maximization.
    """
    share, agrees = 0.5, dict.fromkeys(EVIDENCE, 0.9)
    chances = []
    for _ in range(ROUNDS):
        chances = []
        for row in patterns:
            one, other = share, 1 - share
            for name in EVIDENCE:
                if row[name] is not None:
                    one *= agrees[name] if row[name] else 1 - agrees[name]
                    other *= by_accident[name] if row[name] else 1 - by_accident[name]
            chances.append(one / (one + other))
        # one made-up pair of each kind keeps every estimate between 0 and 1
        weights = [chance * row["pairs"] for chance, row in zip(chances, patterns)]
        share = (sum(weights) + 1) / (sum(row["pairs"] for row in patterns) + 2)
        for name in EVIDENCE:
            told = [(weight, row[name]) for weight, row in zip(weights, patterns) if row[name] is not None]
            agrees[name] = (sum(weight for weight, same in told if same) + 1) / (sum(weight for weight, _ in told) + 2)
    return chances


def _accident(people: DataFrame, value: str) -> Column:
    """Chance that two hosts drawn at random have the same ``value``."""
    counts = people.where(F.col(value).isNotNull()).groupBy(value).count()
    share = F.try_divide(F.sum(F.col("count").cast("double") ** 2), F.sum("count").cast("double") ** 2)
    return counts.agg(F.least(F.greatest(F.coalesce(share, F.lit(0.5)), F.lit(1e-6)), F.lit(0.99))).scalar()


def _near_keys() -> Column:
    """Keys of which two hosts share one if their names are one letter apart and they began within a day.

    These are the name and all that remain when one letter is left out, each with the day and the next.
    """
    name = F.lower("host_name")
    places = F.sequence(F.lit(0), F.length(name))  # place 0 leaves nothing out
    names = F.transform(places, lambda at: F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))
    return F.flatten(F.transform(names, lambda part: F.array(F.xxhash64(part, "host_since"),
                                                             F.xxhash64(part, F.date_add("host_since", 1)))))


def _least_linked(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(host_id, person_id) for all ``ids``: the least id reachable over ``links`` (a, b)."""
    both = links.union(links.select("b", "a")).toDF("host_id", "other").checkpoint()
    people = both.select("host_id", F.col("host_id").alias("person_id")).distinct()
    while True:
        offered = both.join(people.toDF("other", "least"), "other").groupBy("host_id").agg(F.min("least").alias("least"))
        step = people.join(offered, "host_id") \
            .select("host_id", F.least("person_id", "least").alias("person_id"), (F.col("least") < F.col("person_id")).alias("moved")).checkpoint()
        people = step.drop("moved")
        if step.where("moved").isEmpty():
            return ids.join(people, "host_id", "left").select("host_id", F.coalesce("person_id", "host_id").alias("person_id"))


def linked_hosts(hosts: DataFrame, listings: DataFrame) -> DataFrame:
    """Every host id with the least id of the same host (``person_id``), its own if it stands alone.

    Only hosts whose names differ by one letter at most and who began within a day of each other
    are compared.  Whether such a pair is one host is decided by the start day, response rate,
    superhost flag and cities of their listings, weighed as ``match_chances`` learns.  An id with several
    rows counts with its latest record.  Hosts without a name or start day stand alone.  Only the counts
    per pattern of evidence (81 at most) reach the driver.
    """
    record = F.struct("created_at", "host_name", "host_since", "is_superhost", "response_rate")
    latest = stg_hosts(hosts).where("host_id IS NOT NULL").groupBy("host_id").agg(F.max(record).alias("r")) \
        .select("host_id", "r.host_name", "r.host_since", "r.is_superhost", F.nullif("r.response_rate", F.lit(0)).alias("rate"))
    towns = listings.where("city IS NOT NULL").select("host_id", F.struct("country", "city").alias("place")).distinct()
    people = latest.join(towns.groupBy("host_id").agg(F.collect_list("place").alias("places")), "host_id", "left").checkpoint()
    keys = people.where("host_name IS NOT NULL AND host_since IS NOT NULL").select("host_id", F.explode(_near_keys()).alias("key")).distinct()
    pairs = keys.toDF("a", "key").join(keys.toDF("b", "key"), "key").where("a < b").select("a", "b").distinct()
    sides = [people.select(*(F.col(name).alias(f"{side}_{name}".removesuffix("_host_id")) for name in people.columns)) for side in "ab"]
    compared = pairs.join(sides[0], "a").join(sides[1], "b") \
        .where("levenshtein(lower(a_host_name), lower(b_host_name)) < 2 AND abs(datediff(a_host_since, b_host_since)) < 2") \
        .select("a", "b", F.expr("a_host_since = b_host_since").alias("same_day"), F.expr("a_rate = b_rate").alias("same_rate"),
                F.expr("a_is_superhost = b_is_superhost").alias("same_flag"), F.expr("arrays_overlap(a_places, b_places)").alias("shared_place")) \
        .checkpoint()
    patterns = compared.groupBy(*EVIDENCE).agg(F.count("*").alias("pairs")).collect()
    accident = people.select(*(_accident(source, value).alias(name) for name, source, value in (
        ("same_rate", people, "rate"), ("same_flag", people, "is_superhost"), ("shared_place", towns, "place")))).first()
    by_accident = {"same_day": 1 / 3} | (accident.asDict() if accident else {})
    one = [row for row, chance in zip(patterns, match_chances(patterns, by_accident)) if chance > LEAST_CHANCE] if patterns else []
    agreed = F.lit(False)
    for row in one:
        fits = F.lit(True)
        for name in EVIDENCE:
            fits &= F.col(name).eqNullSafe(F.lit(row[name]))
        agreed |= fits
    return _least_linked(people.select("host_id"), compared.where(agreed).select("a", "b"))
