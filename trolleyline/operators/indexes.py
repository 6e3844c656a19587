"""Price indexes. Products are weighted equally, regardless of their number of sightings."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.catalog import with_department
from trolleyline.operators.history import PRODUCT_KEY, aggregate_period_prices


def with_lagged_monthly_price(monthly: DataFrame, months: int) -> DataFrame:
    """Add the product's `previous_price` from exactly `months` calendar months earlier, or null if it had none."""
    lag_window = f"""PARTITION BY retailer, product_id ORDER BY 12 * year(month_start) + month(month_start)
               RANGE BETWEEN {months:d} PRECEDING AND {months:d} PRECEDING"""
    return monthly.selectExpr("*", f"max(price) OVER ({lag_window}) AS previous_price")


def compute_fixed_base_index(sightings: DataFrame) -> DataFrame:
    """Compute each retailer's monthly Jevons index over the products priced in its first month.

    Products are aggregated into cohorts by their own first month. The result is small enough to find the
    retailer's base month in it, which avoids a second pass over the history.
    """
    product_window = "PARTITION BY retailer, product_id ORDER BY month_start"
    cohorts = (
        aggregate_period_prices(sightings, "month")
        .selectExpr(
            "*",
            f"first(month_start) OVER ({product_window}) AS first_month",
            f"ln(price) - ln(first(price) OVER ({product_window})) AS log_ratio",
        )
        .groupBy("retailer", "month_start", "first_month")
        .agg(*exprs("count(*) AS products", "sum(log_ratio) AS log_ratios"))
        .selectExpr(
            "*",
            "first_month = min(first_month) OVER (PARTITION BY retailer) AS matched",
        )
    )
    previous_index = (
        "lag(price_index) OVER (PARTITION BY retailer ORDER BY month_start)"
    )
    return (
        cohorts.groupBy("retailer", "month_start")
        .agg(
            *exprs(
                "sum(if(matched, products, 0)) AS matched_products",
                "max(100 * exp(log_ratios / products)) FILTER (WHERE matched) AS price_index",
            )
        )
        .selectExpr("*", f"try_divide(price_index, {previous_index}) AS month_ratio")
    )


def compute_chained_index(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each department's index, chained month to month over the products priced in both months."""
    department_window = "PARTITION BY department ORDER BY month_start"
    links = (
        with_lagged_monthly_price(
            with_department(aggregate_period_prices(sightings, "month"), catalog), 1
        )
        .groupBy("department", "month_start")
        .agg(
            *exprs(
                "count(previous_price) AS matched",
                "coalesce(avg(ln(price) - ln(previous_price)), 0) AS log_link",
            )
        )
    )
    gap_filled_links = (
        links.selectExpr(
            "*",
            f"int(months_between(lead(month_start) OVER ({department_window}), month_start)) AS months_to_next",
        )
        .selectExpr(
            "*", "explode(sequence(0, coalesce(months_to_next, 1) - 1)) AS months_on"
        )
        .selectExpr(
            "department",
            "add_months(month_start, months_on) AS month_start",
            "if(months_on = 0, matched, 0) AS matched_products",
            "if(months_on = 0, log_link, 0) AS log_link",
        )
    )
    return gap_filled_links.selectExpr(
        "* EXCEPT (log_link)",
        "exp(log_link) AS link_ratio",
        f"100 * exp(sum(log_link) OVER ({department_window})) AS price_index",
    )


def compute_annual_inflation(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly year-over-year price ratios by retailer and department, by each separately, and overall."""
    base_aggregates = (
        with_lagged_monthly_price(
            with_department(aggregate_period_prices(sightings, "month"), catalog), 12
        )
        .where("previous_price IS NOT NULL")
        .groupBy("month_start", "retailer", "department")
        .agg(
            *exprs(
                "count(*) AS products",
                "sum(ln(price) - ln(previous_price)) AS log_ratios",
                "count_if(price > previous_price) AS risers",
                "count_if(price < previous_price) AS fallers",
            )
        )
    )
    grouping_sets = [
        ["month_start", *dimensions]
        for dimensions in (["retailer", "department"], ["retailer"], ["department"], [])
    ]
    return base_aggregates.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *exprs(
            "sum(products) AS matched_products",
            "exp(sum(log_ratios) / sum(products)) AS annual_ratio",
            "sum(risers) AS risers",
            "sum(fallers) AS fallers",
        )
    )


def _compute_overlap_sums(
    products: pd.DataFrame, periods: np.ndarray, share_weight: bool
) -> np.ndarray:
    """Return the three `compute_period_overlaps` sums for a batch of products, each as a period-by-period matrix."""
    period_counts = products["periods"].map(len).to_numpy()
    row_indices = np.repeat(np.arange(len(products)), period_counts)
    column_indices = np.searchsorted(
        periods, np.concatenate(products["periods"].to_numpy())
    )
    is_priced, log_prices = np.zeros((2, len(products), len(periods)))
    is_priced[row_indices, column_indices] = 1
    log_prices[row_indices, column_indices] = np.concatenate(
        products["logs"].to_numpy()
    )
    weights = is_priced / period_counts[:, None] if share_weight else is_priced
    log_price_sums = weights.T @ log_prices
    return np.stack(
        [
            is_priced.T @ is_priced,
            weights.T @ is_priced,
            log_price_sums - log_price_sums.T,
        ]
    )


def compute_period_overlaps(
    sightings: DataFrame, period: str, share_weight: bool
) -> DataFrame:
    """For each retailer and pair of periods `a` and `b`, aggregate over the `products` priced in both.

    `weight` is the sum of the product weights, and `log_ratios` the weighted sum of ln(price in b / price in a).
    A product's weight is 1, or 1 / its number of periods if `share_weight` is set. Periods are given as epoch days.

    Period pairs are never materialised per product. Each task multiplies its product-by-period
    matrices and shuffles only the partial sums, whose size is bounded by the number of periods.
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: (np.empty(0, np.int32), np.zeros((3, 0, 0))))
        for batch in batches:
            for retailer, products in batch.groupby("retailer"):
                previous_periods, previous_sums = totals[retailer]
                periods = np.union1d(
                    previous_periods, np.concatenate(products["periods"].to_numpy())
                )
                sums = _compute_overlap_sums(products, periods, share_weight)
                previous_indices = np.searchsorted(periods, previous_periods)
                sums[:, previous_indices[:, None], previous_indices] += previous_sums
                totals[retailer] = periods, sums
        for retailer, (periods, sums) in totals.items():
            a_indices, b_indices = np.nonzero(sums[0])
            columns = dict(
                zip(["products", "weight", "log_ratios"], sums[:, a_indices, b_indices])
            )
            yield pd.DataFrame(
                {
                    "retailer": retailer,
                    "a": periods[a_indices],
                    "b": periods[b_indices],
                    **columns,
                }
            )

    return (
        aggregate_period_prices(sightings, period)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.expr(
                f"collect_list(struct(unix_date({period}_start) AS period, ln(price) AS log)) AS series"
            )
        )
        .selectExpr("retailer", "series.period AS periods", "series.log AS logs")
        .mapInPandas(
            aggregate_partition,
            "retailer string, a int, b int, products double, weight double, log_ratios double",
        )
        .groupBy("retailer", "a", "b")
        .agg(
            *exprs(
                "bigint(sum(products)) AS products",
                "sum(weight) AS weight",
                "sum(log_ratios) AS log_ratios",
            )
        )
    )


def compute_geks_index(sightings: DataFrame) -> DataFrame:
    """Compute each retailer's GEKS-Jevons index: the geometric mean of the indexes from its first month via each link month."""
    return (
        compute_period_overlaps(sightings, "month", share_weight=False)
        .selectExpr(
            "*",
            "log_ratios / products AS log_jevons",
            "min(a) OVER (PARTITION BY retailer) AS base",
        )
        .selectExpr(
            "*",
            "max(if(b = base, -log_jevons, NULL)) OVER (PARTITION BY retailer, a) AS from_base",
        )
        .groupBy("retailer", F.expr("date_from_unix_date(b) AS month_start"))
        .agg(
            *exprs(
                "count(from_base) AS bridges",
                "100 * exp(avg(from_base + log_jevons)) AS price_index",
            )
        )
    )


def _solve_week_effects(overlaps: pd.DataFrame) -> pd.DataFrame:
    """Solve one retailer's week-by-week normal equations over the connected component containing its first week."""
    weights = (
        overlaps.pivot(index="a", columns="b", values="weight").fillna(0).to_numpy()
    )
    rhs = overlaps.groupby("b")["log_ratios"].sum().to_numpy()
    connected = np.arange(len(rhs)) == 0
    while (reachable := weights[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        (np.diag(weights.sum(axis=0)) - weights)[np.ix_(free_indices, free_indices)],
        rhs[free_indices],
    )
    weeks = overlaps[overlaps["a"] == overlaps["b"]].sort_values("b")
    return weeks[["retailer", "b", "products"]].assign(effect=effects)


def compute_time_product_dummy_index(sightings: DataFrame) -> DataFrame:
    """Compute each retailer's weekly index by least-squares regression of log price on product and week fixed effects.

    Eliminating the product effects leaves one equation per week, so the exact solution
    needs a single pass over the history and no iteration.
    """
    return (
        compute_period_overlaps(sightings, "week", share_weight=True)
        .groupBy("retailer")
        .applyInPandas(
            _solve_week_effects,
            "retailer string, b int, products bigint, effect double",
        )
        .selectExpr(
            "retailer",
            "date_from_unix_date(b) AS week_start",
            "products",
            "100 * exp(effect) AS price_index",
        )
    )
