"""Linear price forecasts and their backtests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.history import PRODUCT_DATE_WINDOW, PRODUCT_KEY, daily_prices


def _zero_if_negligible(value: str) -> str:
    """Return SQL that replaces `value` with 0 if it is small enough to be floating-point summation error."""
    return f"if(abs({value}) < 1e-10, 0d, {value})"


def forecast_linear_trends(sightings: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Fit a least-squares line to each product's daily prices and extrapolate it from the last date.

    The `row_number` window partitions the data by product before aggregation. Otherwise every task would hold and
    shuffle partial aggregates for nearly every product, which are many times larger than the underlying prices.
    """
    fits = (
        daily_prices(sightings)
        .selectExpr(
            "*",
            "double(unix_date(scrape_date)) AS day",
            f"row_number() OVER ({PRODUCT_DATE_WINDOW}) AS point",
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            *exprs(
                "bigint(max(point)) AS points",
                "max(scrape_date) AS last_date",
                "regr_slope(price, day) AS slope",
                "avg(price) + regr_slope(price, day) * (max(day) - avg(day)) AS fitted_price",
                """if(min(price) = max(price), 1,
                      try_divide(pow(covar_pop(price, day), 2), var_pop(price) * var_pop(day))) AS r_squared""",
            )
        )
    )
    return fits.filter("points >= 2").selectExpr(
        *PRODUCT_KEY,
        "points",
        "last_date",
        f"{_zero_if_negligible('slope')} AS slope",
        "fitted_price",
        f"{_zero_if_negligible('r_squared')} AS r_squared",
        f"date_add(last_date, {days_ahead:d}) AS forecast_date",
        f"fitted_price + slope * {days_ahead:d} AS forecast_price",
    )


def backtest_forecasts(sightings: DataFrame, horizon_weeks: int = 8) -> DataFrame:
    """Compute the mean absolute error of the trend and naive (last price) forecasts from each quarter start.

    An expanding window fits the trend over all earlier quarters, which avoids duplicating prices per forecast origin.
    """
    training_window = "PARTITION BY retailer, product_id ORDER BY quarter RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    predictions = (
        daily_prices(sightings)
        .selectExpr(
            "*",
            "unix_date(scrape_date) AS day",
            "unix_date(trunc(scrape_date, 'quarter')) AS quarter",
        )
        .selectExpr(
            "*",
            f"count(*) OVER ({training_window}) AS points",
            f"avg(price) OVER ({training_window}) + regr_slope(price, day) OVER ({training_window}) * (day - avg(day) OVER ({training_window}))"
            " AS trend_price",
            f"max_by(price, day) OVER ({training_window}) AS last_price",
        )
        .filter(f"points >= 2 AND day - quarter < {7 * horizon_weeks:d}")
    )
    group_keys = exprs(
        "retailer",
        "date_from_unix_date(quarter) AS origin",
        "int((day - quarter) / 7) + 1 AS horizon_week",
    )
    return predictions.groupBy(*group_keys).agg(
        F.expr("count(*) AS cases"),
        F.expr(f"{_zero_if_negligible('avg(abs(price - trend_price))')} AS trend_mae"),
        F.expr(f"{_zero_if_negligible('avg(abs(price - last_price))')} AS naive_mae"),
    )
