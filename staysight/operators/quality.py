"""The declared data checks.

Each check returns its offending rows (empty means pass); ``quality_report``
runs all 21 declarations and reports one row per check, passing ones too.
Checks aggregate before anything else, so a hot id or foreign key collapses
map-side instead of meeting in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED_STATUSES = ["confirmed", "cancelled", "pending"]

# (relation, id column) pairs declared unique.
UNIQUE_DECLARATIONS = [
    ("hosts", "host_id"), ("listings", "listing_id"), ("bookings", "booking_id"),
    ("stg_hosts", "host_id"), ("stg_listings", "listing_id"), ("stg_bookings", "booking_id"),
]
# (relation, column) pairs declared not null, in declaration order.
NOT_NULL_DECLARATIONS = [
    ("hosts", "host_id"), ("listings", "listing_id"), ("listings", "host_id"),
    ("bookings", "booking_id"), ("bookings", "listing_id"),
    ("stg_hosts", "host_id"), ("stg_listings", "listing_id"), ("stg_listings", "host_id"),
    ("stg_bookings", "booking_id"), ("stg_bookings", "listing_id"),
    ("int_listings_hosts", "listing_id"), ("int_listings_hosts", "host_id"),
    ("int_bookings_enriched", "booking_id"), ("int_bookings_enriched", "listing_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_unique(relations: dict[str, DataFrame]) -> DataFrame:
    """Repeated ids in the six relations declared unique."""
    return _union([
        duplicate_values(relations[rel], col)
        .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                F.col(col).cast("bigint").alias("value"), "occurrences")
        for rel, col in UNIQUE_DECLARATIONS])


def _null_counts(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """One row per column with the number of NULL rows, from a single pass."""
    agg = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(F.lit(relation).alias("relation"),
                      F.expr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)")
                      ).select("relation", "column_name",
                               F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint")
                               .alias("null_rows"))


def check_not_null(relations: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the fourteen declared not-null columns (0 means pass)."""
    by_relation: dict[str, list[str]] = {}
    for rel, col in NOT_NULL_DECLARATIONS:
        by_relation.setdefault(rel, []).append(col)
    return _union([_null_counts(relations[rel], rel, cols) for rel, cols in by_relation.items()])


def check_accepted_values(bookings: DataFrame, column: str = "booking_status",
                          accepted: list[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Distinct non-NULL values outside the accepted list (exact match), with row counts."""
    return (bookings.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign keys of ``child`` with no parent row, and their child row counts.

    Child rows are counted per key first, so the anti-join sees one row per key.
    """
    counts = (child.filter(F.col(fk).isNotNull()).groupBy(fk)
              .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return counts.join(keys, fk, "left_anti")


def check_relationships(hosts: DataFrame, listings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Listings whose host is missing and bookings whose listing is missing."""
    return _union([
        orphan_keys(listings, "host_id", hosts, "host_id")
        .select(F.lit("listings").alias("child"), F.col("host_id").cast("bigint").alias("fk_value"),
                "rows"),
        orphan_keys(bookings, "listing_id", listings, "listing_id")
        .select(F.lit("bookings").alias("child"),
                F.col("listing_id").cast("bigint").alias("fk_value"), "rows"),
    ])


def _relation_checks(df: DataFrame, relation: str, unique: str | None,
                     not_null: list[str]) -> DataFrame:
    """Unique and not-null failures of one relation from a single aggregation pass.

    With a unique id the rows are grouped by it (partially, map-side): the NULL
    group holds the NULL ids, groups of more than one row are the repeats, and
    per-group NULL counts of the other columns add up to theirs.
    """
    nulls = [c for c in not_null if c != unique]
    if unique is None:
        agg = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c)
                       for c in not_null])
        checks = [(c, "not_null", F.col(c)) for c in not_null]
    else:
        per_id = df.groupBy(unique).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in nulls])
        agg = per_id.agg(
            F.sum(F.when(F.col(unique).isNotNull() & (F.col("_n") > 1), 1).otherwise(0))
            .alias("_dups"),
            F.sum(F.when(F.col(unique).isNull(), F.col("_n")).otherwise(0)).alias("_null_id"),
            *[F.sum(c).alias(c) for c in nulls])
        checks = [(unique, "unique", F.col("_dups"))]
        if unique in not_null:
            checks.append((unique, "not_null", F.col("_null_id")))
        checks += [(c, "not_null", F.col(c)) for c in nulls]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                              F.coalesce(v, F.lit(0)).cast("bigint").alias("failures"))
                     for c, k, v in checks])
    return agg.select(F.lit(relation).alias("relation"), F.inline(rows))


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """All 21 declared checks, one row each: failures and whether the check passed.

    ``relations`` maps hosts, listings, bookings, stg_hosts, stg_listings,
    stg_bookings, int_listings_hosts and int_bookings_enriched to frames.
    Each relation is read once; raw and staged relations produce identical
    plans for their ids, so Spark reuses one shuffle for both.
    """
    unique = dict((rel, col) for rel, col in UNIQUE_DECLARATIONS)
    not_null: dict[str, list[str]] = {}
    for rel, col in NOT_NULL_DECLARATIONS:
        not_null.setdefault(rel, []).append(col)
    frames = [_relation_checks(relations[rel], rel, unique.get(rel), cols)
              for rel, cols in not_null.items()]
    accepted_rows = (check_accepted_values(relations["bookings"])
                     .agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit("bookings").alias("relation"),
                             F.lit("booking_status").alias("column_name"),
                             F.lit("accepted_values").alias("check_name"), "failures"))
    return (_union(frames + [accepted_rows])
            .select("relation", "column_name", "check_name",
                    F.col("failures").cast("bigint").alias("failures"),
                    (F.col("failures") == 0).alias("passed")))


def failed_rows(relations: dict[str, DataFrame]) -> DataFrame:
    """The 21 declared checks with the number of rows that fail each, and the rows of its relation.

    Rows fail a unique check if another row has their id.  Each relation is read once, a raw and a staged
    one together: both are counted alike, so that Spark reuses one shuffle, and checks not declared are left out at the end.
    """
    frames = []
    for relation, df in relations.items():
        ids = [column for name, column in UNIQUE_DECLARATIONS if name == relation]
        failed = {(column, "not_null"): F.count_if(F.col(column).isNull()) for name, column in NOT_NULL_DECLARATIONS if name == relation}
        if relation in ("bookings", "stg_bookings"):
            failed["booking_status", "accepted_values"] = F.count_if(~F.col("booking_status").isin(*ACCEPTED_STATUSES))
        # grouped by id, so that repeats are counted in the same pass
        groups = df.groupBy(*ids).agg(F.count("*").alias("n"), *(count.alias("_".join(check)) for check, count in failed.items()))
        sums = {check: F.sum("_".join(check)) for check in failed} \
            | {(column, "unique"): F.sum(F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.col("n"))) for column in ids}
        checks = [F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("check_name"), F.coalesce(count, F.lit(0)).alias("failed_rows"))
                  for (column, kind), count in sums.items()]
        frames.append(groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.array(*checks).alias("checks"))
                      .select(F.lit(relation).alias("relation"), "rows", F.inline("checks")))
    return _union(frames).where("relation != 'stg_bookings' OR check_name != 'accepted_values'")


def host_conflicts(hosts: DataFrame) -> DataFrame:
    """Host ids exported more than once with a different name or superhost flag.

    Rows are first reduced to distinct (id, name, flag) versions, so the
    distinct counts run over a handful of rows per id.
    """
    versions = (hosts.filter(F.col("host_id").isNotNull())
                .groupBy("host_id", "host_name", "is_superhost")
                .agg(F.count(F.lit(1)).alias("rows")))
    return (versions.groupBy("host_id")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("host_name").alias("names"),
                 F.count_distinct("is_superhost").alias("flags"),
                 F.sort_array(F.collect_set("host_name")).alias("name_values"))
            .filter(F.col("versions") > 1)
            .select("host_id", "rows", "versions", "names", "flags", "name_values"))


def city_spelling_variants(listings: DataFrame) -> DataFrame:
    """City values that differ only by letter case or surrounding spaces.

    Groups listings by country and the lower-cased, space-trimmed city; reports
    groups holding more than one spelling, with listings per group.  The
    reports keep such spellings apart, so this shows where they split.
    """
    spelled = (listings.filter(F.col("city").isNotNull())
               .groupBy("country", F.lower(F.trim("city")).alias("city_key"), "city")
               .agg(F.count(F.lit(1)).alias("rows")))
    return (spelled.groupBy("country", "city_key")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.sum("rows").cast("bigint").alias("listings"),
                 F.sort_array(F.collect_list("city")).alias("city_values"))
            .filter(F.col("spellings") > 1))
