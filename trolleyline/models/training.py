"""Shared training utilities: out-of-fold prediction and fallback models for empty or single-class training data."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.workspace import run_concurrently

NUM_FOLDS = 3


class TrainingResult(NamedTuple):
    """A fitted model for scoring new rows, and out-of-sample predictions for evaluation."""

    model: PipelineModel
    predictions: DataFrame


def fold_sql(*key_exprs: str) -> str:
    """Return SQL that assigns a `fold` by key hash. Equal keys share a fold regardless of row order or partitioning."""
    return f"int(pmod(xxhash64({', '.join(key_exprs)}), {NUM_FOLDS})) AS fold"


def cross_fit(
    examples: DataFrame,
    fit_fn: Callable[[DataFrame], PipelineModel],
    validate: bool = True,
) -> TrainingResult:
    """Fit a model on all examples and, if `validate` is set, one model per fold for out-of-fold predictions."""
    if not validate:
        model = fit_fn(examples)
        return TrainingResult(model, model.transform(examples.limit(0)))
    folds = range(NUM_FOLDS)
    *fold_models, model = run_concurrently(
        examples.sparkSession,
        *(partial(fit_fn, examples.filter(f"fold != {fold}")) for fold in folds),
        partial(fit_fn, examples),
    )
    predictions = (
        fold_models[fold].transform(examples.filter(f"fold = {fold}")) for fold in folds
    )
    return TrainingResult(
        model,
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), predictions),
    )


def constant_model(**values: float) -> SQLTransformer:
    """Return a transformer that adds the given values as constant columns."""
    columns_sql = ", ".join(
        f"double({value}) AS {name}" for name, value in values.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")


def fit_linear_model(regression: LinearRegression, examples: DataFrame) -> Transformer:
    """Fit the regression, or return a model with a constant `prediction` of 0 if there are no examples."""
    return (
        constant_model(prediction=0) if examples.isEmpty() else regression.fit(examples)
    )


def fit_logistic_model(
    examples: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label`, ignoring examples with a null label.

    If either class is missing, return a constant model that predicts the Laplace-smoothed positive rate.
    """
    train_df = examples.filter("label IS NOT NULL").selectExpr(
        *feature_cols, "double(label) AS label"
    )
    n_positive, n_examples = train_df.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if n_positive in (0, n_examples):
        positive_rate = (n_positive + 1) / (n_examples + 2)
        probability_assembler = VectorAssembler(
            inputCols=["of_false", "of_true"], outputCol="chances"
        )
        return PipelineModel(
            [
                constant_model(of_false=1 - positive_rate, of_true=positive_rate),
                probability_assembler,
            ]
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, tol=1e-4, maxIter=50, probabilityCol="chances"
    )
    return PipelineModel([assembler, regression.fit(assembler.transform(train_df))])


def positive_class_probability() -> Column:
    """Extract the positive class probability from the output of a `fit_logistic_model` model."""
    return vector_to_array(F.col("chances"))[1]


def after(stages: Sequence[Transformer], model: PipelineModel) -> PipelineModel:
    """Return the model with the given preprocessing stages prepended."""
    return PipelineModel([*stages, *model.stages])


def area_under_curve(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, with ties counting as half, or None if either class is missing."""
    eval_df = predictions.selectExpr(
        score_col, f"double({label_col}) AS label"
    ).dropna()
    if eval_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(eval_df)
