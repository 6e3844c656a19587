"""Jobs on per-product price history: summaries, alerts, episodes and forecasts.

Jobs that need only daily prices can read them from a `price_store` written by `stored_daily_prices`. They then skip
the raw sightings and process each product without a shuffle.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators import alerts, dynamics, forecasts, history, outliers
from trolleyline.operators.alerts import ALERT_THRESHOLD
from trolleyline.operators.history import PRODUCT_DAY_KEY
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.lake import LakeTable, write_table
from trolleyline.sources.price_store import PriceStore
from trolleyline.sources.tables import filter_by_runs, read_table


def _read_daily_prices(
    spark: SparkSession, data_dir: str, price_store: str | None
) -> DataFrame:
    prices = _read_prices(spark, data_dir, price_store)
    return prices if price_store else history.daily_prices(prices)


def _read_prices(
    spark: SparkSession, data_dir: str, price_store: str | None
) -> DataFrame:
    return (
        PriceStore(spark, price_store).read()
        if price_store
        else read_table(spark, data_dir, "price_history")
    )


def stored_daily_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dates: Sequence[dt.date] | None = None,
    compact: bool = False,
) -> DataFrame:
    """Store each product's lowest daily price, keyed by product for lookups and history jobs, and return the rows.

    With `dates`, only those days' sightings are added to the store. Set `compact` to compact its files afterwards.
    """
    store = PriceStore(spark, resolve_output_folder(spark, target))
    sightings = read_table(spark, data_dir, "price_history")
    store = (
        store.build(sightings)
        if dates is None
        else store.add(filter_by_runs(sightings, None, dates))
    )
    return (store.compact() if compact else store).read()


def look_up_charts(store: PriceStore, periods: DataFrame) -> DataFrame:
    """Add a price chart from the store to each row, given its product_id, active_from and nullable active_to."""
    return history.build_price_charts(store.of_products(periods), periods)


def watched_price_charts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    price_store: str | None = None,
) -> DataFrame:
    """Return a price chart for each watch's active period, using `price_store` or a new store built in `target`."""
    store = PriceStore(spark, price_store or resolve_output_folder(spark, target))
    if not price_store:
        store.build(read_table(spark, data_dir, "price_history"))
    watches = read_table(spark, data_dir, "price_watches").select(
        "watch_id", "product_id", "active_from", "active_to"
    )
    return look_up_charts(store, watches).drop("active_from", "active_to")


def price_history_summary(
    spark: SparkSession, data_dir: str, price_store: str | None = None
) -> DataFrame:
    """Return each product's first, last, lowest and highest price, and its number of price changes."""
    return history.summarize_history(_read_daily_prices(spark, data_dir, price_store))


def sighting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over two weeks in each product's history, and flag whether its retailer was scraped during them."""
    return history.find_gaps(read_table(spark, data_dir, "price_history"))


def price_change_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    price_store: str | None = None,
) -> DataFrame:
    """Write every change of at least `threshold` from a product's last known price to `alerts`."""
    price_alerts = alerts.detect_price_alerts(
        _read_daily_prices(spark, data_dir, price_store), threshold
    )
    return write_table(
        price_alerts, f"{resolve_output_folder(spark, target)}/alerts"
    ).read()


def watch_notifications(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Idempotently append one notification to `outbox` per subscriber and watched price change."""
    sightings, watches = (
        read_table(spark, data_dir, name) for name in ("price_history", "price_watches")
    )
    notifications = alerts.build_notifications(sightings, watches)
    outbox = LakeTable.like(
        notifications, f"{resolve_output_folder(spark, target)}/outbox"
    )
    return outbox.append_new(notifications, ["subscriber_id", *PRODUCT_DAY_KEY]).read()


def out_of_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a product was listed without a price, with its price before and after."""
    return history.find_unpriced_periods(read_table(spark, data_dir, "price_history"))


def promotion_episodes(
    spark: SparkSession, data_dir: str, price_store: str | None = None
) -> DataFrame:
    """Detect promotions: price drops of at least 10% that are reversed within six weeks."""
    return history.detect_promotions(_read_prices(spark, data_dir, price_store))


def price_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price survival curves by retailer and department, treating unchanged prices as right-censored."""
    sightings, catalog = (
        read_table(spark, data_dir, name)
        for name in ("price_history", "product_catalog")
    )
    return dynamics.compute_survival_curves(sightings, catalog)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely scraping errors: invalid prices, and those five times above or below the product's median."""
    return outliers.find_price_outliers(read_table(spark, data_dir, "price_history"))


def weekly_price_panel(
    spark: SparkSession, data_dir: str, price_store: str | None = None
) -> DataFrame:
    """Resample each product's prices to a regular weekly series for charts and forecasts."""
    return history.build_weekly_panel(_read_prices(spark, data_dir, price_store))


def price_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    days_ahead: int = 30,
    price_store: str | None = None,
) -> DataFrame:
    """Forecast each product's price `days_ahead` days ahead from its own least-squares trend."""
    return forecasts.forecast_linear_trends(
        _read_prices(spark, data_dir, price_store), days_ahead
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend forecast against a naive last-price baseline, by retailer, quarter and horizon."""
    return forecasts.backtest_forecasts(read_table(spark, data_dir, "price_history"))
