"""Models based on product descriptions: price regression, department classification and product matching."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.functions.sizes import SIZE
from trolleyline.functions.text import trigram_set, sorted_distinct_words
from trolleyline.models.training import (
    TrainingResult,
    after,
    positive_class_probability,
    constant_model,
    cross_fit,
    fit_logistic_model,
    fit_linear_model,
    fold_sql,
)
from trolleyline.operators.cleaning import with_pack_size
from trolleyline.workspace import materialize

# Typical pack size per base unit, used to center the size features. Otherwise size and unit are nearly collinear,
# and the price model needs ten times as many iterations to converge.
DEFAULT_PACK_SIZES = {"g": 500, "ml": 500, "item": 6}
# Feature hashing dimension. Hashing avoids collecting a vocabulary or dropping any terms.
NUM_HASH_FEATURES = 2**16
# Each task returns a vector of that size on every training iteration, so use large partitions to amortize the cost.
PRODUCTS_PER_TASK = 100_000

# Converts the shelf price model's log prediction to a price, clamped to stay finite and positive.
PREDICTED_PRICE = "exp(least(greatest(prediction, -700), 700))"


def _intersection_size_sql(column: str) -> str:
    return f"size(array_intersect(a.{column}, b.{column}))"


# Every feature is symmetric in the products `a` and `b`. Undefined values default to 0.
MATCH_FEATURES = {
    "shared_words": f"try_divide({_intersection_size_sql('words')}, size(array_union(a.words, b.words)))",
    "shared_trigrams": f"try_divide({_intersection_size_sql('trigrams')}, size(array_union(a.trigrams, b.trigrams)))",
    "contained_trigrams": f"try_divide({_intersection_size_sql('trigrams')}, least(size(a.trigrams), size(b.trigrams)))",
    "same_size": "int(a.quantity = b.quantity AND a.base_unit = b.base_unit)",
    "other_size": "int(a.quantity != b.quantity OR a.base_unit != b.base_unit)",
    "nameless": "int(least(size(a.words), size(b.words)) = 0)",
}


def with_description_features(catalog: DataFrame) -> DataFrame:
    """Add the pack size and the `words` of the product name, excluding the size."""
    name_without_size = F.regexp_replace(
        F.expr("coalesce(product_name, '')"), SIZE, " "
    )
    return with_pack_size(catalog).withColumn(
        "words", sorted_distinct_words(name_without_size, r"\p{L}+")
    )


def build_price_features(catalog: DataFrame) -> DataFrame:
    """Build the shelf price model's features: `terms` from every text column, and the log size per base unit.

    If the size could not be parsed, fall back to tokens containing digits, such as "x6".
    """
    unparsed_size_text = F.expr(
        "if(quantity IS NULL, concat_ws(' ', product_name, weight), '')"
    )
    terms_sql = """concat(words,
                      transform(aisle_words, word -> 'aisle:' || word),
                      transform(size_words, word -> 'size:' || word),
                      array_compact(array('shop:' || retailer, 'department:' || department, 'unit:' || base_unit)))"""
    return (
        with_description_features(catalog)
        .withColumns(
            {
                "aisle_words": sorted_distinct_words("category", r"\p{L}+"),
                "size_words": sorted_distinct_words(unparsed_size_text, r"\b\w*\d\w*"),
            }
        )
        .selectExpr(
            *catalog.columns,
            f"{terms_sql} AS terms",
            *(
                f"if(base_unit = '{unit}', least(ln(quantity / {default_size}), 20), 0) AS log_{unit}"
                for unit, default_size in DEFAULT_PACK_SIZES.items()
            ),
        )
    )


def compute_typical_prices(observations: DataFrame) -> DataFrame:
    """Return the `typical_price` of each product_id: the median of its daily minimum prices."""
    return (
        observations.filter(HAS_VALID_PRICE)
        .groupBy("product_id", "scrape_date")
        .agg(F.expr("min(price) AS price"))
        .groupBy("product_id")
        .agg(F.expr("median(price) AS typical_price"))
    )


def train_shelf_price_model(
    observations: DataFrame,
    catalog: DataFrame,
    num_features: int = NUM_HASH_FEATURES,
    validate: bool = True,
) -> TrainingResult | None:
    """Train a ridge regression of log median price on `build_price_features`. Return None if there are no prices."""
    encoder = PipelineModel(
        [
            HashingTF(
                inputCol="terms",
                outputCol="term_counts",
                numFeatures=num_features,
                binary=True,
            ),
            VectorAssembler(
                inputCols=[
                    "term_counts",
                    *(f"log_{unit}" for unit in DEFAULT_PACK_SIZES),
                ],
                outputCol="features",
            ),
        ]
    )
    products = encoder.transform(
        build_price_features(catalog).join(
            compute_typical_prices(observations), "product_id"
        )
    )
    # Clear the column metadata: VectorAssembler names every vector slot there, and it would be sent to every task.
    products = products.withMetadata("features", {}).selectExpr(
        "product_id",
        "typical_price",
        "features",
        "ln(typical_price) AS label",
        fold_sql("product_id"),
    )
    products = materialize(products)
    n_products = products.count()
    if not n_products:
        return None

    def fit(examples: DataFrame) -> PipelineModel:
        regression = LinearRegression(
            solver="l-bfgs", regParam=5e-4, standardization=False, maxIter=20
        )
        train_df = examples.select("features", "label").coalesce(
            n_products // PRODUCTS_PER_TASK + 1
        )
        return PipelineModel([fit_linear_model(regression, train_df)])

    model, predictions = cross_fit(products, fit, validate)
    price_predictions = predictions.selectExpr(
        "product_id", "typical_price", f"{PREDICTED_PRICE} AS predicted_price"
    )
    return TrainingResult(after(encoder.stages, model), price_predictions)


def build_department_features(catalog: DataFrame) -> DataFrame:
    """Build the department model's `terms` feature from the words of the product name and the base unit."""
    terms_sql = "array_append(words, concat_ws(':', 'unit', base_unit)) AS terms"
    return with_description_features(catalog).selectExpr(*catalog.columns, terms_sql)


def train_department_model(
    catalog: DataFrame, num_features: int = NUM_HASH_FEATURES, validate: bool = True
) -> TrainingResult | None:
    """Train a naive Bayes classifier on `build_department_features`. Return None if there are no labels.

    Products with identical terms share a fold to prevent label leakage from duplicate listings. A fold that holds
    all the labels has no data to train on, so it is assigned the first department, with uniform probability.
    """
    products = materialize(
        build_department_features(catalog).selectExpr("*", fold_sql("terms"))
    )
    default_department, n_departments = products.selectExpr(
        "min(department)", "count(DISTINCT department)"
    ).first()
    if not n_departments:
        return None
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )

    def fit(examples: DataFrame) -> PipelineModel:
        train_df = examples.filter("department IS NOT NULL")
        if train_df.isEmpty():
            assembler = VectorAssembler(inputCols=["belief"], outputCol="probability")
            stages = [constant_model(prediction=0, belief=1 / n_departments), assembler]
            class_names = [default_department]
        else:
            indexer = StringIndexer(
                inputCol="department", outputCol="label", stringOrderType="alphabetAsc"
            )
            indexer_model = indexer.fit(train_df)
            stages = [NaiveBayes(smoothing=0.02).fit(indexer_model.transform(train_df))]
            class_names = indexer_model.labelsArray[0]
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_department",
            labels=list(class_names),
        )
        return PipelineModel([*stages, label_decoder])

    model, predictions = cross_fit(hashing_tf.transform(products), fit, validate)
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    department_predictions = predictions.select(
        "product_id", "department", "predicted_department", confidence
    )
    return TrainingResult(after([hashing_tf], model), department_predictions)


def predict_department_and_price(
    listings: DataFrame,
    department_model: PipelineModel | None,
    price_model: PipelineModel | None,
) -> DataFrame:
    """Add each listing's `predicted_department` and, given that, its `expected_price`; null without a model."""
    classified = listings.selectExpr("*", "string(NULL) AS department")
    if department_model:
        classified = department_model.transform(build_department_features(listings))
        classified = classified.selectExpr(
            *listings.columns, "predicted_department AS department"
        )
    predictions = (
        price_model.transform(build_price_features(classified))
        if price_model
        else classified
    )
    expected_price_sql = PREDICTED_PRICE if price_model else "double(NULL)"
    return predictions.selectExpr(
        *listings.columns,
        "department AS predicted_department",
        f"{expected_price_sql} AS expected_price",
    )


def build_match_features(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the match model's features for each pair whose `left_id` and `right_id` are both in the catalog."""
    products = materialize(
        with_description_features(catalog)
        .withColumn(
            "trigrams", trigram_set(F.expr("concat(' ', array_join(words, '  '), ' ')"))
        )
        .selectExpr("product_id", "struct(words, trigrams, quantity, base_unit)")
    )
    # Force a sort-merge join: Spark greatly underestimates the size of the trigram arrays and might broadcast them.
    products = products.hint("merge")
    return (
        pairs.join(products.toDF("left_id", "a"), "left_id")
        .join(products.toDF("right_id", "b"), "right_id")
        .selectExpr(
            *pairs.columns,
            *(f"coalesce({sql}, 0) AS {name}" for name, sql in MATCH_FEATURES.items()),
        )
    )


def train_match_model(labels: DataFrame, catalog: DataFrame) -> TrainingResult:
    """Train a logistic model of whether two listings are the same product. All labels for a pair share a fold."""
    fold_expr = fold_sql("least(left_id, right_id)", "greatest(left_id, right_id)")
    pairs = materialize(
        build_match_features(labels, catalog).selectExpr(
            "*", "same_product AS label", fold_expr
        )
    )
    model, predictions = cross_fit(
        pairs, lambda examples: fit_logistic_model(examples, list(MATCH_FEATURES))
    )
    return TrainingResult(
        model,
        predictions.withColumn("score", positive_class_probability()).select(
            *labels.columns, "score"
        ),
    )
