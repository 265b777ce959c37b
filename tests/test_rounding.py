"""Exact half-up rounding against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staysight.functions.revenue import revenue_per_night
from staysight.functions.rounding import half_up_div, ratio_pct_1dp, round_mean_2dp

BIG = 10 ** 17


def expected_div(n, d):
    if d == 0:
        return None
    return int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-BIG, BIG), st.integers(-10 ** 9, 10 ** 9)),
                min_size=1, max_size=40))
def test_half_up_div_matches_decimal(spark, pairs):
    pairs = pairs + [(5, 2), (-5, 2), (1, 0), (0, 7), (7, -2), (BIG, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [(r.n, r.d, r.q) for r in df.select("n", "d", half_up_div(F.col("n"), F.col("d"))
                                               .alias("q")).collect()]
    for n, d, q in got:
        want = expected_div(n, d)
        assert (None if q is None else int(q)) == want, (n, d, q, want)


def test_mean_and_percent_edges(spark):
    # sums in cents and counts; the means sit exactly on or next to a half cent
    rows = [(1005, 10), (1004, 10), (-1005, 10), (2, 3), (1, 2), (0, 0)]
    df = spark.createDataFrame(rows, "c long, n long")
    means = [r.m for r in df.select(round_mean_2dp(F.col("c"), F.col("n")).alias("m")).collect()]
    assert means == [1.01, 1.0, -1.01, 0.01, 0.01, None]
    pct = spark.createDataFrame([(1, 6), (1, 8), (0, 0), (2, 3)], "a long, b long")
    got = [r.p for r in pct.select(ratio_pct_1dp(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [16.7, 12.5, None, 66.7]


def test_revenue_per_night_half_cent(spark):
    df = spark.createDataFrame([(Decimal("440.02"), 4), (Decimal("0.05"), 2), (Decimal("1"), 0),
                                (None, 3)], "rev decimal(20,2), nights int")
    got = [r.v for r in df.select(revenue_per_night(F.col("rev"), "nights").alias("v")).collect()]
    assert got == [Decimal("110.01"), Decimal("0.03"), None, None]
