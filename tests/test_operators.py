"""Test the generic operators against brute-force results and check their handling of key skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from quayside.operators import periods
from quayside.operators.components import connected_components
from quayside.operators.hot_keys import sample_hot_keys
from quayside.operators.joins import lookup_join
from quayside.operators.layout import one_task_per_file
from quayside.operators.one_edit import one_edit_pairs
from quayside.operators.ordered import as_of_join, with_preceding_max
from quayside.operators.quantiles import medians
from tests.helpers import row_multiset

KEYS = ["hot"] * 5 + [None, None, "a", "b", ""]
SCHEMA = "key string, at long, value long"


def random_rows(seed: int, count: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    values = [None, *range(50)]
    return [
        (rng.choice(KEYS), rng.randint(-20, 20), rng.choice(values))
        for _ in range(count)
    ]


def test_with_preceding_max(spark, either_size):
    rows = random_rows(1)
    result_df = with_preceding_max(
        spark.createDataFrame(rows, SCHEMA), ["key"], col("at"), {"best": col("value")}
    )

    def expected_max(key, at):
        return max(
            (v for k, t, v in rows if k == key and t < at and v is not None),
            default=None,
        )

    assert row_multiset(result_df) == Counter(
        (key, at, value, expected_max(key, at)) for key, at, value in rows
    )


def test_as_of_join(spark, either_size):
    rows = random_rows(2)
    right_rows = sorted({(key, at) for key, at, _ in random_rows(3, 40)}, key=str)
    joined_df = as_of_join(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(right_rows, "key string, since long"),
        ["key"],
        col("at"),
        col("since"),
    )

    def expected_since(key, at):
        return max(
            (t for k, t in right_rows if k is not None and k == key and t <= at),
            default=None,
        )

    assert row_multiset(joined_df) == Counter(
        (key, at, value, expected_since(key, at)) for key, at, value in rows
    )


def test_medians(spark, either_size):
    rows = [*random_rows(4), ("single", 5, 0), ("pair", 1, 0), ("pair", 2, 0)]
    groups = {
        key: [at for row_key, at, _ in rows if row_key == key] for key, _, _ in rows
    }
    assert row_multiset(
        medians(spark.createDataFrame(rows, SCHEMA), ["key"], "at")
    ) == Counter(
        (key, len(numbers), statistics.median_low(numbers), statistics.median(numbers))
        for key, numbers in groups.items()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_regular_join(spark, either_size, how):
    df = spark.createDataFrame(random_rows(5), SCHEMA)
    entries = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(entries, "key string, entry int")
    assert row_multiset(lookup_join(df, lookup_df, ["key"], how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a key, with broadcasts and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.quayside.broadcastBytes", -1)
    session.conf.set("spark.quayside.hotKeys.rowsPerDraw", 200)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return session.range(64_000, numPartitions=32).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("position", ["id", "key"])
def test_preceding_max_splits_hot_key_across_partitions(skewed, position):
    result_df = with_preceding_max(skewed, ["key"], col(position), {"best": col("id")})
    assert largest_partition_fraction(result_df) < 0.15


def test_lookup_join_splits_hot_key_across_partitions(skewed):
    lookup_df = skewed.sparkSession.range(64_000).select(
        col("id").alias("key"), lit(1).alias("x")
    )
    assert largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.15


def test_one_task_per_file_separates_keys_and_splits_hot_key(skewed):
    df = skewed.withColumn("key", col("key") % 10)
    partitioned_df = one_task_per_file(df, "key", 8000).withColumn(
        "task", spark_partition_id()
    )
    rows_per_file = row_multiset(partitioned_df, "task", "key")
    assert sorted(task for task, _ in rows_per_file) == list(range(4 + 5))
    assert rows_per_file.total() == 64_000 and max(rows_per_file.values()) < 8500


@pytest.fixture(scope="module")
def offers() -> list[tuple]:
    rng = random.Random(6)
    starts = (date(2024, 2, 1) + timedelta(rng.randint(0, 70)) for _ in range(60))
    return [
        (
            rng.choice("aab"),
            rng.randint(1, 3),
            start,
            start + timedelta(rng.randint(0, 4)),
        )
        for start in starts
    ]


@pytest.fixture
def offer_rows(spark, offers):
    return spark.createDataFrame(offers, "key string, price int, start date, end date")


def dates_in_range(start: date, end: date) -> list[date]:
    return [start + timedelta(n) for n in range((end - start).days + 1)]


def covered_days(intervals) -> Counter:
    return Counter(
        (key, day)
        for key, *_, start, end in intervals
        for day in dates_in_range(start, end)
    )


def test_disjoint_periods_and_gaps_cover_full_date_range(offers, offer_rows):
    disjoint = periods.remove_overlaps(offer_rows, ["key"], "start", "end").collect()
    gaps = periods.gaps(offer_rows, ["key"], "start", "end").drop("gap_days").collect()
    covered = covered_days(offers)
    assert covered_days(disjoint) == dict.fromkeys(covered, 1)
    days = {key: [day for row_key, day in covered if row_key == key] for key in "ab"}
    assert covered_days(disjoint + gaps) == covered_days(
        (k, min(d), max(d)) for k, d in days.items()
    )


def test_count_active_periods(offers, offer_rows):
    active_counts = covered_days(offers)
    assert row_multiset(
        periods.count_active_periods(offer_rows, ["key"], "start", "end")
    ) == Counter(
        (key, day, active_counts[key, day])
        for key, day in product(
            "ab", dates_in_range(date(2024, 1, 1), date(2024, 12, 31))
        )
        if active_counts[key, day] != active_counts[key, day - timedelta(1)]
    )


def test_count_conflicts(offers, offer_rows):
    expected = Counter()
    for key in "ab":
        key_offers = [offer[1:] for offer in offers if offer[0] == key]
        conflict_starts = [
            max(a[1], b[1])
            for a, b in combinations(key_offers, 2)
            if a[0] != b[0] and max(a[1], b[1]) <= min(a[2], b[2])
        ]
        expected[key, len(key_offers), len(conflict_starts), min(conflict_starts)] += 1
    assert (
        row_multiset(
            periods.count_conflicts(offer_rows, ["key"], "price", "start", "end")
        )
        == expected
    )


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_one_edit_pairs(spark):
    texts = {
        "".join(letters) for n in range(1, 5) for letters in product("ab🌿", repeat=n)
    }
    rng = random.Random(7)
    for length in (15, 16, 17, 192):
        base_text = "".join(rng.choices("xyé", k=length))
        for n in range(length + 1):
            head, tail = base_text[:n], base_text[n:]
            texts |= {head + tail[1:], head + "#" + tail, head + "#" + tail[1:]}
    pairs_df = one_edit_pairs(
        spark.createDataFrame([(t,) for t in texts], "name string"), "name"
    )
    assert row_multiset(pairs_df, "a.name", "b.name") == Counter(
        pair for pair in combinations(sorted(texts), 2) if one_edit_apart(*pair)
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(2000, n) for n in range(2001, 2500)]
    ring = [
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (3001, 3000),
        (3000, 3000),
        (3000, None),
    ]
    edges_df = spark.createDataFrame(chain + star + ring, "node int, other int")
    components = connected_components(edges_df).groupBy("component")
    stats_df = components.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert row_multiset(stats_df) == Counter(
        [(0, 999, 1000), (2000, 2499, 500), (3000, 3002, 3)]
    )


def test_sample_is_bounded_and_detects_hot_key(spark, as_if_large):
    df = spark.range(60_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), "id"
    )
    (sample,) = sample_hot_keys(df, ["key"], col("id")).values()
    assert 10 < len(sample) < 35 and all(value % 3 == 0 for value in sample)
