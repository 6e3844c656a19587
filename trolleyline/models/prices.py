"""Price forecasting and price change models. The last eight weeks are held out from training for evaluation."""

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.models.training import (
    TrainingResult,
    positive_class_probability,
    fit_logistic_model,
    fit_linear_model,
)
from trolleyline.operators.history import (
    PRODUCT_DATE_WINDOW,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    daily_prices,
    with_previous_price,
)
from trolleyline.workspace import materialize

HOLDOUT_DAYS = 56
# A product is active if it has had a price within this many days.
ACTIVE_PRODUCT_DAYS = 28
# Promotions bias the median downward, so the usual price is estimated with a slightly higher quantile.
USUAL_PRICE_QUANTILE = 0.6

_EPOCH = dt.date(1970, 1, 1)
# Sentinel day number for prices with a null date. It sorts before all other days.
_NULL_DAY = -(2**31)

# `gap` is ln(usual price / last price). It is split by sign because discounts revert while increases persist.
# An absolute gap above 1 is treated as a price parsing error.
FORECAST_FEATURES = {
    "horizon": "horizon",
    "below_usual": "greatest(gap, 0)",
    "below_usual_later": "greatest(gap, 0) * sqrt(horizon)",
    "above_usual": "least(gap, 0)",
    "above_usual_later": "least(gap, 0) * sqrt(horizon)",
    "off_mean": "mean_gap",
    "off_mean_later": "mean_gap * sqrt(horizon)",
    "discount_habit": "discount_habit",
    "discount_habit_later": "discount_habit * sqrt(horizon)",
}
_FORECAST_INPUTS = [
    "last_price",
    "anchor",
    *(f"{sql} AS {name}" for name, sql in FORECAST_FEATURES.items()),
]
_PREDICTED_PRICE = "exp(least(greatest(anchor + least(greatest(prediction, -1), 1), -700), 700)) AS predicted_price"

_PRIOR_ROWS_WINDOW = (
    f"{PRODUCT_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_RECENT_ROWS_WINDOW = f"{PRODUCT_DATE_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING"
CHANGE_FEATURES = {
    "change_odds": f"ln((count_if(label) OVER ({_PRIOR_ROWS_WINDOW}) + 1) / (count_if(NOT label) OVER ({_PRIOR_ROWS_WINDOW}) + 4))",
    "days_since": "ln(datediff(scrape_date, previous_date))",
    "just_fell": f"coalesce(int(lag(price < previous_price) OVER ({PRODUCT_DATE_WINDOW})), 0)",
    "just_rose": f"coalesce(int(lag(price > previous_price) OVER ({PRODUCT_DATE_WINDOW})), 0)",
    "on_offer": f"int(previous_price < 0.92 * max(price) OVER ({_RECENT_ROWS_WINDOW}))",
    "off_recent_mean": f"least(abs(ln(previous_price) - avg(ln(price)) OVER ({_RECENT_ROWS_WINDOW})), 1)",
}


def with_days_from_cutoff(observations: DataFrame) -> DataFrame:
    """Return daily prices with a `day` offset: 0 at the cutoff, positive in the holdout period."""
    cutoff = observations.selectExpr(
        f"date_sub(max(scrape_date), {HOLDOUT_DAYS})"
    ).scalar()
    return daily_prices(observations).withColumn(
        "day", F.datediff("scrape_date", cutoff)
    )


def _grouped_quantiles(
    values: np.ndarray, group_ids: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the given quantile of each group, without interpolation. Group ids are consecutive from 0."""
    sizes = np.bincount(group_ids)
    return values[
        np.lexsort((values, group_ids))[
            np.cumsum(sizes) - sizes + (sizes * quantile + 1e-9).astype(int)
        ]
    ]


def _compute_block_stats(
    series: pa.RecordBatch, origin_day: int, known_only: bool
) -> Iterator[pa.RecordBatch]:
    """Compute the block statistics used by `_build_block_features` for a batch of products.

    `discount_habit` is the running average of each block's mean signed deviation from its median log price.
    """
    product_idx = np.repeat(
        np.arange(len(series)), series["days"].value_lengths().to_numpy()
    )
    days = (
        series["days"].flatten().fill_null(_NULL_DAY).to_numpy().astype(np.int64)
        - origin_day
    )
    prices = series["prices"].flatten().to_numpy()
    if known_only:
        is_known = (days <= 0) & (days != _NULL_DAY - origin_day)
        product_idx = product_idx[is_known]
        days = days[is_known]
        prices = prices[is_known]
    if not len(days):
        return
    log_prices = np.log(prices)
    blocks = -(-days // HOLDOUT_DAYS)
    is_block_start = np.r_[
        True, (product_idx[1:] != product_idx[:-1]) | (blocks[1:] != blocks[:-1])
    ]
    group_ids = np.cumsum(is_block_start) - 1
    starts = np.flatnonzero(is_block_start)
    ends = np.r_[starts[1:], len(days)]
    block_products = product_idx[starts]
    has_next = np.r_[block_products[1:] == block_products[:-1], False]

    medians = _grouped_quantiles(log_prices, group_ids, 0.5)
    deviations = log_prices - medians[group_ids]
    mean_deviations = np.bincount(
        group_ids, np.where(abs(deviations) < 1, deviations, 0)
    ) / (ends - starts)
    running_deviations = np.concatenate(
        [*map(np.cumsum, np.split(mean_deviations, np.flatnonzero(~has_next)[:-1] + 1))]
    )
    running_deviations /= (
        np.arange(len(block_products))
        - np.searchsorted(block_products, block_products)
        + 1
    )
    carry_forward = has_next[group_ids]
    usual_log_prices = _grouped_quantiles(
        np.r_[log_prices, log_prices[carry_forward]],
        np.r_[group_ids, group_ids[carry_forward] + 1],
        USUAL_PRICE_QUANTILE,
    )

    output_idx = np.flatnonzero(~has_next if known_only else has_next)
    stats = {
        "last_day": days[ends - 1],
        "last_price": prices[ends - 1],
        "recent_mean": medians + mean_deviations,
        "discount_habit": running_deviations,
        "usual": usual_log_prices,
    }
    next_idx = pa.array(output_idx + 1, mask=~has_next[output_idx])
    offsets = np.r_[starts, len(days)].astype(np.int32)
    yield pa.record_batch(
        {name: series[name].take(block_products[output_idx]) for name in PRODUCT_KEY}
        | {name: values[output_idx] for name, values in stats.items()}
        | {"next_block": pa.array(blocks[starts]).take(next_idx)}
        | {
            "next_days": pa.ListArray.from_arrays(offsets, pa.array(days)).take(
                next_idx
            )
        }
        | {
            "next_prices": pa.ListArray.from_arrays(offsets, pa.array(prices)).take(
                next_idx
            )
        }
    )


def _build_block_features(
    series: DataFrame, origin: dt.date, known_only: bool
) -> DataFrame:
    """Build each product's features as of the end of each eight-week block, where block 0 ends on `origin`.

    Return every block that has a `next_block`, along with its `next_days` and `next_prices`. With `known_only`,
    return only the last block up to and including `origin`. `anchor` is the last log price, or the usual log price
    if the last one looks like a parsing error.
    """

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_block_stats(batch, (origin - _EPOCH).days, known_only)

    schema = (
        "retailer string, product_id bigint, last_day bigint, last_price double, recent_mean double, "
        "discount_habit double, usual double, next_block bigint, next_days array<bigint>, next_prices array<double>"
    )
    return (
        series.mapInArrow(compute_stats, schema)
        .selectExpr(
            "*", "if(abs(usual - ln(last_price)) > 1, usual, ln(last_price)) AS anchor"
        )
        .selectExpr("*", "usual - anchor AS gap")
        .selectExpr(
            "*",
            "if(abs(recent_mean - anchor) < 1, recent_mean - anchor, 0) AS mean_gap",
        )
    )


def build_forecast_examples(series: DataFrame, end_date: dt.date | None) -> DataFrame:
    """Pair the daily prices from `collect_price_series` with features as of the start of their eight-week block.

    The holdout period, which ends on `end_date`, is exactly one block, so training examples have the same form as
    the forecasts to be made. `label` is the change in log price from the anchor.
    """
    cutoff = (end_date or _EPOCH) - dt.timedelta(days=HOLDOUT_DAYS)
    return (
        materialize(_build_block_features(series, cutoff, known_only=False))
        .selectExpr("*", "posexplode(next_days) AS (place, day)")
        .selectExpr(
            "*",
            "next_prices[place] AS price",
            f"day / {HOLDOUT_DAYS} - next_block + 1 AS horizon",
        )
        .withColumn("scrape_date", F.date_add(F.lit(cutoff), F.expr("int(day)")))
        .selectExpr("*", "next_block > 0 AS held_out", "ln(price) - anchor AS label")
        .selectExpr(*PRODUCT_DAY_KEY, "price", "held_out", "label", *_FORECAST_INPUTS)
    )


def fit_forecast(examples: DataFrame) -> PipelineModel:
    """Fit one linear model for all products in a single pass, excluding prices that look like parsing errors."""
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    train_df = assembler.transform(examples.filter("NOT held_out AND abs(label) < 1"))
    return PipelineModel(
        [
            assembler,
            fit_linear_model(
                LinearRegression(solver="normal", regParam=1e-4), train_df
            ),
        ]
    )


def predict_prices(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the `predicted_price` for each example, along with the actual and last prices."""
    return model.transform(examples).selectExpr(
        *PRODUCT_DAY_KEY, "price AS actual_price", "last_price", _PREDICTED_PRICE
    )


def forecast_weekly_prices(
    model: PipelineModel, series: DataFrame, origin: dt.date
) -> DataFrame:
    """Forecast the eight weeks after `origin` for each product active on that date, using only prices known by then."""
    weekly_features = (
        _build_block_features(series, origin, known_only=True)
        .filter(f"last_day > -{ACTIVE_PRODUCT_DAYS}")
        .selectExpr("*", f"explode(sequence(1, {HOLDOUT_DAYS // 7})) AS horizon_week")
        .selectExpr("*", f"(7 * horizon_week - 3) / {HOLDOUT_DAYS} AS horizon")
        .selectExpr(*PRODUCT_KEY, "horizon_week", *_FORECAST_INPUTS)
    )
    forecasts = model.transform(weekly_features).withColumn("origin", F.lit(origin))
    return forecasts.selectExpr(
        "origin", *PRODUCT_KEY, "horizon_week", "last_price", _PREDICTED_PRICE
    )


def with_actual_prices(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the week's minimum price to each weekly forecast as `actual_price`, or null if none has been observed.

    Prices are grouped into overlapping two-week buckets, so each forecast joins to at most fourteen daily prices.
    """
    first_origin = forecasts.selectExpr("min(origin)").scalar()
    week_sql = "floor(unix_date(scrape_date) / 7)"
    price_buckets = (
        daily_prices(observations.filter(F.col("scrape_date") > first_origin))
        .selectExpr("*", f"explode(array({week_sql} - 1, {week_sql})) AS grid_week")
        .groupBy(*PRODUCT_KEY, "grid_week")
        .agg(F.expr("collect_list(struct(scrape_date, price)) AS days"))
    )
    days_in_week_sql = "filter(days, day -> ceil(datediff(day.scrape_date, origin) / 7) = horizon_week)"
    return (
        forecasts.selectExpr(
            "*", "floor((unix_date(origin) + 1) / 7) + horizon_week - 1 AS grid_week"
        )
        .join(price_buckets.hint("merge"), [*PRODUCT_KEY, "grid_week"], "left")
        .selectExpr(
            *forecasts.columns, f"array_min({days_in_week_sql}.price) AS actual_price"
        )
    )


def train_change_model(observations: DataFrame) -> TrainingResult:
    """Train a price change classifier and predict each held-out day's change `probability` from earlier days only."""
    examples = materialize(
        with_previous_price(with_days_from_cutoff(observations))
        .selectExpr("*", "price != previous_price AS label")
        .selectExpr(
            *PRODUCT_DAY_KEY,
            "day",
            "label",
            *(f"{sql} AS {name}" for name, sql in CHANGE_FEATURES.items()),
        )
        .filter("label IS NOT NULL")
    )
    model = fit_logistic_model(examples.filter("day <= 0"), list(CHANGE_FEATURES))
    predictions = model.transform(examples.filter("day > 0")).withColumn(
        "probability", positive_class_probability()
    )
    return TrainingResult(
        model,
        predictions.selectExpr(*PRODUCT_DAY_KEY, "label AS changed", "probability"),
    )
