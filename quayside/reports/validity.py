"""Reports on validity periods, when products are active (for sale). Both dates are inclusive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from quayside.functions.values import finite, is_finite, utc_date
from quayside.operators import periods
from quayside.operators.shaping import first_match
from quayside.products import VALIDITY_COLUMNS

# Inclusive upper bound, in days, of each shelf life band.
SHELF_LIFE_BANDS = {"reversed": -1, "month": 30, "half_year": 182, "year": 365}


def _filter_valid_periods(lake: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a creation date on or before the expiry date."""
    has_valid_dates = col("p_create_date") <= col("p_expiry_date")
    return lake.filter(col("p_id").isNotNull() & has_valid_dates)


def find_expiring_products(
    lake: DataFrame, today: date, within_days: int = 30
) -> DataFrame:
    """Find products active ``today`` whose latest expiry is at most ``within_days`` days away."""
    is_active = lit(today).between(col("p_create_date"), col("p_expiry_date"))
    return (
        _filter_valid_periods(lake)
        .filter(col("p_expiry_date") >= today)
        .groupBy("p_id")
        .agg(
            F.max("p_expiry_date").alias("last_expiry"),
            datediff(F.max("p_expiry_date"), lit(today)).alias("days_left"),
            F.min(when(is_active, finite(col("p_price")))).alias("lowest_price"),
            bool_or(is_active).alias("on_sale"),
        )
        .filter(col("on_sale") & (col("days_left") <= within_days))
        .drop("on_sale")
    )


def assortment_timeline(lake: DataFrame) -> DataFrame:
    """Return each category's distinct active product count on every date that it changes."""
    disjoint = periods.remove_overlaps(
        _filter_valid_periods(lake), ["p_category", "p_id"], *VALIDITY_COLUMNS
    )
    timeline = periods.count_active_periods(disjoint, ["p_category"], *VALIDITY_COLUMNS)
    return timeline.withColumnsRenamed({"day": "from_day", "n_running": "n_valid"})


def find_validity_gaps(lake: DataFrame) -> DataFrame:
    """Find the gaps between each product's validity periods."""
    return periods.gaps(_filter_valid_periods(lake), ["p_id"], *VALIDITY_COLUMNS)


def count_conflicting_offers(lake: DataFrame) -> DataFrame:
    """Count pairs of distinct offers with overlapping periods and different prices, per product."""
    offers = (
        _filter_valid_periods(lake)
        .filter(is_finite(col("p_price")))
        .select("p_id", "p_price", *VALIDITY_COLUMNS)
        .distinct()
    )
    counts = periods.count_conflicts(offers, ["p_id"], "p_price", *VALIDITY_COLUMNS)
    return counts.filter(col("n_conflicts") > 0).withColumnRenamed(
        "n_periods", "n_offers"
    )


def shelf_life_distribution(lake: DataFrame) -> DataFrame:
    """Count total and expired-on-arrival rows by category and shelf life band."""
    duration_days = datediff("p_expiry_date", "p_create_date")
    bands = {
        band: duration_days <= max_days for band, max_days in SHELF_LIFE_BANDS.items()
    }
    band = first_match({"unknown": duration_days.isNull(), **bands}, "longer").alias(
        "band"
    )
    is_expired_on_arrival = col("p_expiry_date") < utc_date(col("written_at"))
    category_total = F.sum(count("*")).over(Window.partitionBy("p_category"))
    return lake.groupBy("p_category", band).agg(
        count("*").alias("n_rows"),
        (count("*") / category_total).alias("category_share"),
        avg(duration_days).alias("avg_days"),
        count_if(is_expired_on_arrival).alias("n_expired_on_arrival"),
    )
