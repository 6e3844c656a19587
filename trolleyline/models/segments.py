"""Product segmentation by pricing behaviour, such as stable, frequently discounted or frequently unavailable."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from trolleyline.functions import exprs
from trolleyline.operators.history import PRODUCT_DATE_WINDOW, PRODUCT_KEY, product_days
from trolleyline.workspace import materialize

STYLE_FEATURES = ["change_rate", "discount_share", "unpriced_share"]
MIN_PRICED_DAYS = 8
MAX_SEED_ATTEMPTS = 20


def compute_pricing_styles(observations: DataFrame) -> DataFrame:
    """Compute how often each product changes price, is at least 10% below its median price, and has no price."""
    discounted_prices_sql = (
        "filter(prices, price -> price < median AND round(price / median, 6) <= 0.9)"
    )
    return (
        product_days(observations)
        .selectExpr(
            "*",
            f"price != lag(price) IGNORE NULLS OVER ({PRODUCT_DATE_WINDOW}) AS changed",
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            *exprs(
                "count(*) AS days",
                "count_if(changed) AS changes",
                "sort_array(collect_list(price)) AS prices",
            )
        )
        .filter(f"size(prices) >= {MIN_PRICED_DAYS}")
        .selectExpr(
            "*",
            "prices[int((size(prices) - 1) / 2)] / 2 + prices[int(size(prices) / 2)] / 2 AS median",
        )
        .selectExpr(
            *PRODUCT_KEY,
            "changes / (size(prices) - 1) AS change_rate",
            f"size({discounted_prices_sql}) / size(prices) AS discount_share",
            "(days - size(prices)) / days AS unpriced_share",
        )
    )


def cluster_pricing_styles(styles: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add a k-means `segment` column, retrying with a different seed if any cluster is empty."""
    styles = materialize(styles)
    n_segments = styles.select(*STYLE_FEATURES).distinct().limit(n_segments).count()
    if n_segments < 2:
        return styles.selectExpr("*", "0 AS segment")
    features_df = VectorAssembler(
        inputCols=STYLE_FEATURES, outputCol="features"
    ).transform(styles)
    for seed in range(MAX_SEED_ATTEMPTS):
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            tol=1e-4,
            predictionCol="segment",
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means found no {n_segments} non-empty segments")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return the product count and mean feature values of each segment."""
    return segmented.groupBy("segment").agg(
        *exprs(
            "count(*) AS products",
            *(f"avg({name}) AS {name}" for name in STYLE_FEATURES),
        )
    )
