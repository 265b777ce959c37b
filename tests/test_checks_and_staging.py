"""Data checks on planted faults, strict staging, and the salted join."""

from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staysight.operators import marts, quality
from staysight.operators.joins import int_bookings_enriched, salted_join
from staysight.operators.staging import assert_parsable, stg_bookings, stg_hosts
from staysight.plans.build import quality_relations
from tests.fixtures import BOOKINGS, HOSTS, raw_tables


def report(spark, **kw):
    h, l, b = raw_tables(spark, **kw)
    return {(r.relation, r.column_name, r.check_name): r.failures
            for r in quality.quality_report(quality_relations(h, l, b)).collect()}


def test_clean_fixture_passes_except_orphans(spark):
    rep = report(spark)
    assert len(rep) == 21
    assert all(v == 0 for v in rep.values())
    h, l, b = raw_tables(spark)
    orphans = {(r.child, r.fk_value, r.rows) for r in quality.check_relationships(h, l, b).collect()}
    assert orphans == {("listings", 99, 1), ("bookings", 99, 1)}


def test_repeated_booking_is_reported_and_counted(spark):
    rows = BOOKINGS + [BOOKINGS[0]]
    rep = report(spark, bookings=rows)
    assert rep[("bookings", "booking_id", "unique")] == 1
    assert rep[("stg_bookings", "booking_id", "unique")] == 1
    h, l, b = raw_tables(spark, bookings=rows)
    e = int_bookings_enriched(b, l, h)
    lyon = [r for r in marts.booking_summary(e).collect() if r.city == "Lyon"][0]
    assert lyon.total_bookings == 6
    jan = [r for r in marts.seasonal_occupancy(e).collect()
           if str(r.booking_month) == "2024-01-01"][0]
    assert jan.total_bookings == 2


def test_repeated_host_multiplies_joined_rows(spark):
    rows = HOSTS + [HOSTS[0]]
    h, l, b = raw_tables(spark, hosts=rows)
    assert int_bookings_enriched(b, l, h).count() == 11
    assert report(spark, hosts=rows)[("hosts", "host_id", "unique")] == 1


def test_null_booking_id(spark):
    rows = [(None,) + BOOKINGS[0][1:]] + BOOKINGS[1:]
    rep = report(spark, bookings=rows)
    assert rep[("bookings", "booking_id", "not_null")] == 1
    assert rep[("int_bookings_enriched", "booking_id", "not_null")] == 1
    h, l, b = raw_tables(spark, bookings=rows)
    lyon = [r for r in marts.booking_summary(int_bookings_enriched(b, l, h)).collect()
            if r.city == "Lyon"][0]
    assert lyon.total_bookings == 4 and lyon.total_revenue == D("630.00")


def test_status_spelling(spark):
    rows = [BOOKINGS[0][:7] + ("Confirmed",) + BOOKINGS[0][8:]] + BOOKINGS[1:]
    h, l, b = raw_tables(spark, bookings=rows)
    bad = {(r.booking_status, r.rows) for r in quality.check_accepted_values(b).collect()}
    assert bad == {("Confirmed", 1)}
    e = int_bookings_enriched(b, l, h)
    assert e.filter(F.col("booking_status") == "confirmed").count() == 4
    row = [r for r in marts.bookings_overview(e).collect() if r.booking_id == 100][0]
    assert (row.is_confirmed, row.is_cancelled, row.is_pending) == (0, 0, 0)


def test_null_status_passes_and_keys_unknown(spark):
    rows = [BOOKINGS[0][:7] + (None,) + BOOKINGS[0][8:]] + BOOKINGS[1:]
    h, l, b = raw_tables(spark, bookings=rows)
    assert quality.check_accepted_values(b).count() == 0
    e = int_bookings_enriched(b, l, h)
    row = [r for r in marts.monthly_trends(e).collect()
           if r.booking_status is None][0]
    import hashlib
    assert row.month_city_roomtype_status_sk == hashlib.md5(
        b"2024-01|Lyon|Private room|UNKNOWN").hexdigest()


@pytest.mark.parametrize("bad", ["2025-02-30", "06/14/2025", "2024-1-5", "2024-01-05 x"])
def test_malformed_date_fails(spark, bad):
    rows = [BOOKINGS[0][:2] + (bad,) + BOOKINGS[0][3:]] + BOOKINGS[1:]
    _, _, b = raw_tables(spark, bookings=rows)
    with pytest.raises(PySparkException):
        stg_bookings(b).collect()
    with pytest.raises(PySparkException):
        assert_parsable(b, "bookings")


def test_malformed_unused_column_fails_the_check(spark):
    rows = [HOSTS[0][:2] + ("2015-13-01",) + HOSTS[0][3:]] + HOSTS[1:]
    h, _, _ = raw_tables(spark, hosts=rows)
    stg_hosts(h).select("host_id").collect()   # pruned: not parsed
    with pytest.raises(PySparkException):
        assert_parsable(h, "hosts")


def test_staging_keeps_text_verbatim(spark):
    h, _, b = raw_tables(spark)
    names = {r.host_id: r.host_name for r in stg_hosts(h).collect()}
    assert names[1] == "Ann"
    ts = {r.booking_id: r.created_at for r in stg_bookings(b).collect()}
    assert str(ts[103]) == "2024-04-15 08:00:00"


def test_salted_join_equals_plain_join(spark):
    # one hot key holding most rows, some NULL keys and an unmatched key
    fact = spark.createDataFrame(
        [(i, 7 if i % 10 else (None if i % 20 == 0 else i % 5)) for i in range(400)],
        "id long, k long")
    dim = spark.createDataFrame([(7, "hot"), (7, "hot-dup"), (1, "a"), (2, "b"), (3, "c")],
                                "k long, v string")
    salted = salted_join(fact, dim, "k", ["id"], rows_per_task=25, dim_estimate=1 << 40)
    plain = fact.join(dim, "k", "inner")
    key = ["k", "id", "v"]
    assert sorted(salted.select(*key).collect()) == sorted(plain.select(*key).collect())
    assert salted.count() == plain.count()


def test_refused_broadcast_falls_back_to_salting(spark):
    import staysight.operators.joins as joins
    fact = spark.createDataFrame([(i, 7 if i % 3 else 1) for i in range(300)], "id long, k long")
    dim = spark.createDataFrame([(7, "hot"), (1, "a")], "k long, v string")
    saved = joins.MAX_BROADCAST_ROWS
    joins.MAX_BROADCAST_ROWS = 1
    try:
        joined = joins.salted_join(fact, dim, "k", ["id"], rows_per_task=50,
                                   dim_estimate=0)
        text = joined._jdf.queryExecution().optimizedPlan().toString()
        assert "_salt" in text
        assert joined.count() == 300
    finally:
        joins.MAX_BROADCAST_ROWS = saved
