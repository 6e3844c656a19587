"""Jobs that train a model and score held-out rows, and jobs that run batch inference with saved models.

Each training run saves its model to a new folder under `models`, recorded in report.json. Earlier models are retained.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from trolleyline.models import descriptions, prices, segments
from trolleyline.models.training import TrainingResult, area_under_curve
from trolleyline.operators.catalog import new_listings
from trolleyline.operators.history import daily_prices, collect_price_series
from trolleyline.plans.outputs import resolve_output_folder, report
from trolleyline.sources.lake import LakeTable, write_table
from trolleyline.sources.tables import (
    read_table,
    create_small_df,
    repartition_for_parsing,
)
from trolleyline.workspace import run_concurrently, materialize


def _save_model(model: PipelineModel, target: str) -> str:
    model_path = f"{target}/models/{dt.datetime.now(dt.UTC):%Y%m%d-%H%M%S-%f}"
    model.save(model_path)
    return model_path


def _save_model_and_predictions(
    training_result: TrainingResult, target: str
) -> tuple[str, DataFrame]:
    """Save the model and materialize its predictions concurrently, and return the model path and predictions."""
    model, predictions = training_result
    return tuple(
        run_concurrently(
            predictions.sparkSession,
            lambda: _save_model(model, target),
            lambda: materialize(predictions),
        )
    )


def _compute_metrics(df: DataFrame, *agg_exprs: str) -> dict[str, object]:
    return df.selectExpr(*agg_exprs).first().asDict()


def _get_last_scrape_date(sightings: DataFrame) -> dt.date | None:
    return sightings.selectExpr("max(scrape_date)").first()[0]


def _compute_forecast_metrics(forecasts: DataFrame) -> dict[str, object]:
    loss_exprs = (
        f"avg(least(pow(ln({price_column}) - ln(actual_price), 2), 1)) AS {price_column}_loss"
        for price_column in ("predicted_price", "last_price")
    )
    return _compute_metrics(forecasts, "count(*) AS forecasts", *loss_exprs)


def next_price_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Hold out the last eight weeks, train and save one model on the earlier data, and forecast the held-out prices."""
    target = resolve_output_folder(spark, target)
    sightings = read_table(spark, data_dir, "price_history")
    examples = prices.build_forecast_examples(
        collect_price_series(daily_prices(sightings)), _get_last_scrape_date(sightings)
    )
    model_path = _save_model(prices.fit_forecast(examples), target)
    forecasts = prices.predict_prices(
        PipelineModel.load(model_path), examples.filter("held_out")
    )
    report(spark, target, model=model_path, **_compute_forecast_metrics(forecasts))
    return forecasts


def saved_model_forecasts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
    origins: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Write an eight-week forecast per origin to `forecasts`, and return all stored forecasts with any known actuals.

    `model` is the path of a model saved by `next_price_model`. If omitted, a model is first trained on all but
    the last eight weeks. `origins` defaults to the last date in the history and the date four weeks earlier.
    A rerun overwrites only the partitions of its own origins.
    """
    target = resolve_output_folder(spark, target)
    sightings = read_table(spark, data_dir, "price_history")
    series = materialize(collect_price_series(daily_prices(sightings)))
    last_day = _get_last_scrape_date(sightings)
    model = model or _save_model(
        prices.fit_forecast(prices.build_forecast_examples(series, last_day)), target
    )
    if origins is None:
        origins = [last_day - dt.timedelta(weeks=4), last_day] if last_day else []

    forecast_table = LakeTable.declare(
        spark,
        f"{target}/forecasts",
        "origin date, retailer string, product_id bigint, horizon_week int, last_price double, predicted_price double",
        ["origin"],
    )
    loaded_model = PipelineModel.load(model)
    for origin in origins:
        weekly_forecasts = materialize(
            prices.forecast_weekly_prices(loaded_model, series, origin)
        )
        forecast_table.replace(
            weekly_forecasts,
            covering=create_small_df(spark, [(origin,)], "origin date"),
        )
    forecasts = prices.with_actual_prices(forecast_table.read(), sightings)
    report(
        spark,
        target,
        model=model,
        **_compute_forecast_metrics(forecasts.filter("actual_price IS NOT NULL")),
    )
    return forecasts


def price_change_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that each product's price changes at its next sighting, over the last eight weeks."""
    target = resolve_output_folder(spark, target)
    model_path, predictions = _save_model_and_predictions(
        prices.train_change_model(read_table(spark, data_dir, "price_history")), target
    )
    report(
        spark,
        target,
        model=model_path,
        area_under_curve=area_under_curve(predictions, "probability", "changed"),
    )
    return predictions


def shelf_price_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    hashed_terms: int = descriptions.NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict each product's price from its description alone, and return it alongside the typical observed price."""
    target = resolve_output_folder(spark, target)
    catalog = repartition_for_parsing(read_table(spark, data_dir, "product_catalog"))
    training_result = descriptions.train_shelf_price_model(
        read_table(spark, data_dir, "price_history"), catalog, hashed_terms
    )
    if training_result is None:
        return create_small_df(
            spark, [], "product_id bigint, typical_price double, predicted_price double"
        )
    model_path, predictions = _save_model_and_predictions(training_result, target)
    metrics = _compute_metrics(
        predictions,
        "avg(pow(ln(predicted_price) - ln(typical_price), 2)) AS mean_squared_log_error",
        "var_pop(ln(typical_price)) AS log_price_variance",
    )
    report(spark, target, model=model_path, **metrics)
    return predictions


def department_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    hashed_terms: int = descriptions.NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict each product's department from its name and size, to classify unlabelled products and flag wrong labels."""
    target = resolve_output_folder(spark, target)
    catalog = repartition_for_parsing(read_table(spark, data_dir, "product_catalog"))
    training_result = descriptions.train_department_model(catalog, hashed_terms)
    if training_result is None:
        return catalog.selectExpr(
            "product_id",
            "department",
            "string(NULL) AS predicted_department",
            "double(NULL) AS confidence",
        )
    model_path, predictions = _save_model_and_predictions(training_result, target)
    metrics = _compute_metrics(
        predictions,
        "count(department) AS labelled",
        "avg(int(predicted_department = department)) AS accuracy",
    )
    report(spark, target, model=model_path, **metrics)
    return predictions


def new_listing_scoring(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    department_model: str | None = None,
    price_model: str | None = None,
) -> DataFrame:
    """Write scraped products missing from the catalog to `new_listings`, with a predicted department and price.

    The model arguments are paths saved by the `department_model` and `shelf_price_model` jobs. An omitted model is
    first trained on the catalog and saved. A `price_ratio` above 1 means a listing costs more than similar products.
    """
    target, catalog = resolve_output_folder(spark, target), repartition_for_parsing(
        read_table(spark, data_dir, "product_catalog")
    )

    def train_and_save_department_model() -> str | None:
        training_result = descriptions.train_department_model(catalog, validate=False)
        return training_result and _save_model(
            training_result.model, f"{target}/departments"
        )

    def train_and_save_price_model() -> str | None:
        sightings = read_table(spark, data_dir, "price_history")
        training_result = descriptions.train_shelf_price_model(
            sightings, catalog, validate=False
        )
        return training_result and _save_model(
            training_result.model, f"{target}/prices"
        )

    model_paths = run_concurrently(
        spark,
        lambda: department_model or train_and_save_department_model(),
        lambda: price_model or train_and_save_price_model(),
    )
    listings = new_listings(
        repartition_for_parsing(read_table(spark, data_dir, "raw_products")), catalog
    )
    predictions = descriptions.predict_department_and_price(
        listings, *(path and PipelineModel.load(path) for path in model_paths)
    )
    predictions = predictions.selectExpr(
        "* EXCEPT (seen_price)",
        "seen_price",
        "seen_price / expected_price AS price_ratio",
    )
    report(spark, target, department_model=model_paths[0], price_model=model_paths[1])
    return write_table(predictions, f"{target}/new_listings").read()


def product_match_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the match probability of each manually labelled pair of listings, using a model trained on other pairs."""
    target = resolve_output_folder(spark, target)
    catalog = repartition_for_parsing(read_table(spark, data_dir, "product_catalog"))
    labels = read_table(spark, data_dir, "match_labels")
    model_path, predictions = _save_model_and_predictions(
        descriptions.train_match_model(labels, catalog), target
    )
    report(
        spark,
        target,
        model=model_path,
        area_under_curve=area_under_curve(predictions, "score", "same_product"),
    )
    return predictions


def pricing_style_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster products into four segments by pricing style, and write the centroids and cluster sizes to `centres`."""
    segmented = segments.cluster_pricing_styles(
        segments.compute_pricing_styles(read_table(spark, data_dir, "price_history"))
    )
    write_table(
        segments.compute_segment_centroids(segmented),
        f"{resolve_output_folder(spark, target)}/centres",
    )
    return segmented
