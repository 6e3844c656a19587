"""Tests for holdout model quality on realistic data, valid output on edge cases, and target leakage."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path
from statistics import multimode

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.brute_force import group_by
from tests.support import (
    assert_same_rows,
    data_files,
    day,
    make_df,
    make_timestamp,
    read_rows,
    run_sql,
    to_tuples,
)
from trolleyline.models.descriptions import (
    build_department_features,
    build_price_features,
)
from trolleyline.models.segments import STYLE_FEATURES, cluster_pricing_styles
from trolleyline.models.training import positive_class_probability, fit_logistic_model
from trolleyline.plans import lake, learning, statements


def read_report(target):
    return json.loads(Path(target, "report.json").read_text())


def exact_auc(scored_rows):
    positives, negatives = (
        np.array([score for label, score in scored_rows if label is cls])
        for cls in (True, False)
    )
    return (
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        if len(positives) and len(negatives)
        else None
    )


def load_lagged_prices(data_dir):
    """Return daily prices with their lagged values, in date order per product, and the inclusive training cutoff."""
    cutoff = max(
        row["scrape_date"] for row in read_rows(data_dir, "price_history")
    ) - dt.timedelta(days=56)
    return (
        sorted(
            to_tuples(
                run_sql(data_dir, statements.build_sql_statement("daily_price_steps"))
            )
        ),
        cutoff,
    )


def test_price_forecast_beats_last_price_baseline(spark, data_dir, sample_dir, target):
    lagged_prices, cutoff = load_lagged_prices(data_dir)
    last_prices = {row[:2]: row[3] for row in lagged_prices if row[2] <= cutoff}
    result = to_tuples(learning.next_price_model(spark, data_dir, target))
    assert_same_rows(
        [row[:5] for row in result],
        [
            (*row[:4], last_prices[row[:2]])
            for row in lagged_prices
            if row[2] > cutoff and row[:2] in last_prices
        ],
    )
    actual, last_price, predicted = np.log([row[3:] for row in result]).T
    model_loss, naive_loss = (
        np.minimum((forecast - actual) ** 2, 1).mean()
        for forecast in (predicted, last_price)
    )
    assert np.isfinite(predicted).all()
    assert read_report(target)["predicted_price_loss"] == pytest.approx(model_loss)
    assert data_dir != sample_dir or model_loss < naive_loss


def test_price_change_model_meets_auc_threshold(spark, data_dir, sample_dir, target):
    lagged_prices, cutoff = load_lagged_prices(data_dir)
    result = to_tuples(learning.price_change_model(spark, data_dir, target))
    assert_same_rows(
        [row[:4] for row in result],
        [
            (*row[:3], row[3] != row[5])
            for row in lagged_prices
            if row[2] > cutoff and row[4]
        ],
    )
    assert all(0 <= row[4] <= 1 for row in result)
    auc = exact_auc([row[3:] for row in result])
    assert read_report(target)["area_under_curve"] == pytest.approx(auc, abs=1e-3)
    assert data_dir != sample_dir or auc >= 0.65


@pytest.mark.parametrize(
    ("job", "days_changed"),
    [(learning.next_price_model, 56), (learning.price_change_model, 1)],
)
def test_price_predictions_have_no_target_leakage(spark, tables, job, days_changed):
    def predict(factor):
        prices = [
            (product, offset, 1 + (product * offset % 5 == 0) / 2)
            for product in range(9)
            for offset in range(0, 351, 7)
        ]
        history = [
            (
                n,
                "a",
                product,
                day(offset),
                price * (factor if offset > 350 - days_changed else 1),
                make_timestamp(),
            )
            for n, (product, offset, price) in enumerate(prices)
        ]
        return [
            (*row[:3], row[-1])
            for row in to_tuples(job(spark, tables(price_history=history)))
        ]

    assert_same_rows(predict(3), predict(1))


def test_shelf_price_model_predicts_prices_from_descriptions(
    spark, data_dir, sample_dir, target
):
    catalog_ids = {row["product_id"] for row in read_rows(data_dir, "product_catalog")}
    median_prices = [
        (
            product_id,
            float(
                np.median(
                    [
                        min(row[3] for row in day_rows)
                        for day_rows in group_by(rows, lambda row: row[2]).values()
                    ]
                )
            ),
        )
        for product_id, rows in group_by(
            load_lagged_prices(data_dir)[0], lambda row: row[1]
        ).items()
        if product_id in catalog_ids
    ]
    result = to_tuples(learning.shelf_price_model(spark, data_dir, target))
    assert_same_rows([row[:2] for row in result], median_prices)
    actual, predicted = np.log([row[1:] for row in result]).T
    assert np.isfinite(predicted).all()
    assert read_report(target)["mean_squared_log_error"] == pytest.approx(
        np.mean((predicted - actual) ** 2)
    )
    assert (
        data_dir != sample_dir
        or np.mean((predicted - actual) ** 2) <= 0.4 * actual.var()
    )

    features_df = build_price_features(
        make_df(spark, "product_catalog", [(1, "newshop", "tea", None, None, None)])
    )
    assert np.isfinite(
        PipelineModel.load(read_report(target)["model"])
        .transform(features_df)
        .first()
        .prediction
    )


def test_department_model_classifies_products_from_descriptions(
    spark, data_dir, sample_dir, target
):
    catalog = [
        (row["product_id"], row["department"])
        for row in read_rows(data_dir, "product_catalog")
    ]
    label_counts = Counter(
        department for _, department in catalog if department is not None
    )
    result = to_tuples(learning.department_model(spark, data_dir, target))
    assert_same_rows([row[:2] for row in result], catalog)
    assert all(
        predicted in label_counts and 0 <= confidence <= 1
        for *_, predicted, confidence in result
    )
    n_errors = sum(
        department not in (None, predicted) for _, department, predicted, _ in result
    )
    assert read_report(target)["accuracy"] == pytest.approx(
        1 - n_errors / label_counts.total()
    )
    assert data_dir != sample_dir or 3 * n_errors <= label_counts.total() - max(
        label_counts.values()
    )

    features_df = build_department_features(
        make_df(spark, "product_catalog", [(1, "newshop", "tea", None, None, None)])
    )
    assert (
        PipelineModel.load(read_report(target)["model"])
        .transform(features_df)
        .first()
        .predicted_department
        in label_counts
    )


def test_department_predictions_have_no_target_leakage(spark, tables):
    catalog = [
        (n, "a", "tea", "x" * (n + 1), None, f"department {n}") for n in range(12)
    ]
    assert (
        learning.department_model(spark, tables(product_catalog=catalog))
        .filter("department = predicted_department")
        .isEmpty()
    )


@pytest.mark.parametrize("department", [None, "drinks"])
def test_department_model_handles_at_most_one_label(spark, tables, department):
    catalog = [
        (1, "a", "tea", "Tea", None, department),
        (2, "a", "tea", None, None, None),
    ]
    predictions_df = learning.department_model(spark, tables(product_catalog=catalog))
    assert (
        to_tuples(predictions_df.select("predicted_department")) == [(department,)] * 2
    )


def test_match_model_meets_auc_threshold_with_symmetric_scores(
    spark, data_dir, sample_dir, target
):
    catalog_ids = {row["product_id"] for row in read_rows(data_dir, "product_catalog")}
    labels = [
        tuple(row.values())
        for row in read_rows(data_dir, "match_labels")
        if {row["left_id"], row["right_id"]} <= catalog_ids
    ]
    result = to_tuples(learning.product_match_model(spark, data_dir, target))
    assert_same_rows([row[:4] for row in result], labels)
    assert all(0 <= row[4] <= 1 for row in result)
    assert all(
        len({row[4] for row in rows}) == 1
        for rows in group_by(result, lambda row: frozenset(row[1:3])).values()
    )
    assert Path(read_report(target)["model"]).is_dir()
    assert data_dir != sample_dir or exact_auc([row[3:] for row in result]) >= 0.9


def test_products_are_assigned_to_nearest_centroid(spark, data_dir, target):
    observed_day_counts = Counter(
        key[:2]
        for key in {
            (row["retailer"], row["product_id"], row["scrape_date"])
            for row in read_rows(data_dir, "price_history")
        }
    )
    expected = []
    for product, rows in group_by(
        load_lagged_prices(data_dir)[0], lambda row: row[:2]
    ).items():
        if len(prices := np.array([row[3] for row in rows])) >= 8:
            discounted = np.round(prices / np.median(prices), 6) <= 0.9
            expected.append(
                (
                    *product,
                    np.mean(np.diff(prices) != 0),
                    discounted.mean(),
                    1 - len(prices) / observed_day_counts[product],
                )
            )
    result = to_tuples(learning.pricing_style_clusters(spark, data_dir, target))
    assert_same_rows([row[:5] for row in result], expected)

    points = np.array([row[2:5] for row in result])
    segments = np.array([row[5] for row in result])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(points)), segments] <= distances.min(axis=1) + 0.01
    ).all()
    assert_same_rows(
        spark.read.parquet(f"{target}/centres"),
        [(n, int(sum(segments == n)), *centroids[n]) for n in range(4)],
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_few_distinct_styles_each_get_a_segment(spark, distinct):
    points = [(0.0, 0.0, 0.0)] * 200 + [
        (1.0, 1.0, 1.0),
        (0.001, 0.0, 0.0),
        (0.0, 1e-6, 0.0),
    ][: distinct - 1]
    segmented_df = cluster_pricing_styles(
        make_df(spark, ", ".join(f"{name} double" for name in STYLE_FEATURES), points)
    )
    assert {segment for (segment,) in to_tuples(segmented_df.select("segment"))} == set(
        range(distinct)
    )


def word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05}")


def test_rare_token_in_large_vocabulary_affects_predicted_price(spark, tables, target):
    names = [
        " ".join(word(5 * (n // 3) + position) for position in range(5))
        for n in range(3000)
    ] + ["saffron"] * 2
    catalog = [(n, "a", "tea", name, None, None) for n, name in enumerate(names)]
    history = [
        (n, "a", n, day(0), 50.0 if name == "saffron" else 1.0, make_timestamp())
        for n, name in enumerate(names)
    ]
    learning.shelf_price_model(
        spark, tables(product_catalog=catalog, price_history=history), target
    )
    features_df = build_price_features(
        make_df(spark, "product_catalog", [catalog[0], catalog[-1]])
    )
    common, rare = (
        PipelineModel.load(read_report(target)["model"])
        .transform(features_df)
        .collect()
    )
    assert np.exp(rare.prediction) > 1.5 * np.exp(common.prediction)


def test_department_model_handles_thousands_of_classes(spark, tables):
    catalog = [(n, "a", "tea", word(n), None, f"department {n}") for n in range(2100)]
    predictions_df = learning.department_model(
        spark, tables(product_catalog=catalog), hashed_terms=64
    )
    assert predictions_df.filter("predicted_department IS NOT NULL").count() == 2100


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([None], 0.5), ([True, True], 0.75), ([False], 1 / 3)],
)
def test_logistic_model_predicts_constant_probability_without_both_classes(
    spark, labels, expected
):
    train_df = make_df(
        spark, "size double, label boolean", [(1.0, label) for label in labels]
    )
    scored_df = fit_logistic_model(train_df, ["size"]).transform(
        make_df(spark, "size double", [(0.0,), (9.0,)])
    )
    assert_same_rows(scored_df.select(positive_class_probability()), [(expected,)] * 2)


def test_saved_model_forecasts_later_origins_without_retraining(
    spark, data_dir, sample_dir, target, monkeypatch
):
    lagged_prices, cutoff = load_lagged_prices(data_dir)
    origins = [cutoff + dt.timedelta(days) for days in (28, 56)]
    expected = []
    for origin in origins:
        for product, rows in group_by(lagged_prices, lambda row: row[:2]).items():
            prices = {(row[2] - origin).days: row[3] for row in rows}
            if recent_prices := [
                prices[offset] for offset in range(-27, 1) if offset in prices
            ]:
                for week in range(1, 9):
                    week_prices = [
                        prices[offset]
                        for offset in range(7 * week - 6, 7 * week + 1)
                        if offset in prices
                    ]
                    expected.append(
                        (
                            origin,
                            *product,
                            week,
                            recent_prices[-1],
                            min(week_prices, default=None),
                        )
                    )
    result = to_tuples(learning.saved_model_forecasts(spark, data_dir, target))
    assert_same_rows([(*row[:5], row[6]) for row in result], expected)
    report = read_report(target)
    if data_dir == sample_dir:
        assert report["predicted_price_loss"] < report["last_price_loss"]
        for origin in origins:
            assert (
                np.mean(
                    [
                        abs(row[5] / row[4] - 1) <= 0.25
                        for row in result
                        if row[0] == origin
                    ]
                )
                >= 0.8
            )

    monkeypatch.delattr("trolleyline.models.prices.fit_forecast")
    first_origin_files = data_files(f"{target}/forecasts/origin={origins[0]}")
    assert_same_rows(
        learning.saved_model_forecasts(
            spark, data_dir, target, report["model"], origins[1:]
        ),
        result,
    )
    assert (
        first_origin_files or data_dir != sample_dir
    ) and first_origin_files < data_files(target)


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_dir"])
def test_saved_models_predict_department_and_price_for_new_listings(
    spark, request, folder, target, monkeypatch
):
    data_dir = request.getfixturevalue(folder)
    result = to_tuples(learning.new_listing_scoring(spark, data_dir, target))
    inserted_df = lake.catalog_upsert(spark, data_dir).filter("outcome = 'inserted'")
    assert_same_rows(
        [row[:4] for row in result],
        inserted_df.select("retailer", "product_name", "weight", "category"),
    )
    assert all(
        department is not None and 0 < price < np.inf
        for *_, department, price, _, _ in result
    )
    if folder == "larger_dir":
        observed_prices, ratios = np.array([row[6:] for row in result if row[6]]).T
        assert (
            np.abs(np.log(ratios)).mean()
            <= 0.7 * np.abs(np.log(observed_prices / np.median(observed_prices))).mean()
        )
        labelled_rows = (
            row for row in read_rows(data_dir, "product_catalog") if row["department"]
        )
        rows_by_category = group_by(
            labelled_rows, lambda row: (row["retailer"], row["category"])
        )
        top_departments = {
            key: multimode(row["department"] for row in rows)
            for key, rows in rows_by_category.items()
        }
        assert (
            np.mean(
                [
                    row[4] in top_departments[row[0], row[3]]
                    for row in result
                    if (row[0], row[3]) in top_departments
                ]
            )
            >= 0.8
        )

    monkeypatch.delattr("trolleyline.models.descriptions.cross_fit")
    assert_same_rows(
        learning.new_listing_scoring(spark, data_dir, target, **read_report(target)),
        result,
    )


def test_new_listing_has_only_median_price_when_catalog_is_empty(spark, tables):
    prices = enumerate(["£1", "2 for £4", "0"])
    records = [
        (record_id, "a", day(0), make_timestamp(), "tea", "Tea", price, None)
        for record_id, price in prices
    ]
    scored_df = learning.new_listing_scoring(spark, tables(raw_products=records))
    assert to_tuples(scored_df) == [("a", "Tea", None, "tea", None, None, 1.5, None)]
