"""Test sketch-based estimates against exact results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quayside.plans import reporting
from quayside.plans.tables import read_lake, table_path
from quayside.reports.sketches import estimate_distinct_ids, build_id_sketches
from quayside.session import defaults
from tests.awkward import write_table
from tests.helpers import NOON, row_multiset


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Create a lake whose ID and price cardinality far exceeds the sketch capacity."""
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("crowded")
    ids = [f"Pr{n}" for n in range(90_000)]
    ids += [f"Busy{n}" for n in range(20, 200, 3) for _ in range(n)]
    rng.shuffle(ids)
    rows = [
        (
            p_id,
            None,
            "Home",
            rng.gauss(0, 99),
            None,
            None,
            NOON + timedelta(rng.randint(0, 45)),
        )
        for p_id in ids
    ]
    write_table(folder, "bronze_products", rows, row_group_size=20_000)
    return str(folder)


@pytest.fixture(params=["awkward_dir", "sample_dir", "crowded_dir"])
def data_dir(request, spark):
    """Yield each data directory, using small input splits to force sketch merges across tasks."""
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir) -> list[dict]:
    return pq.read_table(table_path(data_dir, "bronze_products")).to_pylist()


def test_distinct_products(spark, data_dir, rows):
    ids = defaultdict(list)
    for row in rows:
        if row["p_id"] is not None:
            for month in (f"{row['written_at']:%Y-%m}", "all"):
                ids[row["p_category"], month].append(row["p_id"])
    estimates = reporting.approx_distinct_products(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == {
        (*key, len(ids[key])): 1 for key in ids
    }
    for category, month, _, estimate in estimates:
        exact = len(set(ids[category, month]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sketches_of_repeated_loads_merge_without_double_counting(spark, awkward_dir):
    sketches = build_id_sketches(read_lake(spark, awkward_dir))
    single_df, merged_df = (
        estimate_distinct_ids(s).drop("n_rows")
        for s in (sketches, sketches.union(sketches))
    )
    assert row_multiset(merged_df) == row_multiset(single_df)


def test_price_percentiles(spark, data_dir, rows):
    prices_by_category = defaultdict(list)
    for row in rows:
        if row["p_price"] is not None and math.isfinite(row["p_price"]):
            prices_by_category[row["p_category"]].append(row["p_price"])
    estimates = (
        reporting.approx_price_quantiles(spark, data_dir).orderBy("pct").collect()
    )
    assert len(estimates) == 6 * len(prices_by_category)
    previous_estimates = {}
    for category, percentile, count, estimate in estimates:
        prices = prices_by_category[category]
        assert count == len(prices) and estimate in prices
        assert (
            sum(price < estimate for price in prices)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(price <= estimate for price in prices)
            >= (percentile / 100 - 0.005) * count - 1
        )
        assert estimate >= previous_estimates.get(category, estimate)
        previous_estimates[category] = estimate


def test_frequent_products(spark, data_dir, rows):
    exact_counts = Counter(row["p_id"] for row in rows if row["p_id"] is not None)
    total = exact_counts.total()
    estimates = reporting.approx_frequent_products(spark, data_dir).collect()
    reported_ids = {row.p_id for row in estimates}
    assert len(reported_ids) == len(estimates)
    assert reported_ids >= {
        p_id for p_id, count in exact_counts.items() if count >= total / 1000
    }
    for p_id, estimate, n_total in estimates:
        assert n_total == total
        assert abs(estimate - exact_counts[p_id]) <= total / 2000 <= exact_counts[p_id]
