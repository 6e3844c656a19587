"""Jobs that aggregate prices across products: indexes, rankings and dashboard summaries."""

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators import indexes, reports
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.lake import write_table
from trolleyline.sources.tables import read_table


def _read_history_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_history"), read_table(
        spark, data_dir, "product_catalog"
    )


def fixed_base_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's monthly Jevons index, with its first month as the base period."""
    return indexes.compute_fixed_base_index(
        read_table(spark, data_dir, "price_history")
    )


def chained_department_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's chained monthly index, which accounts for new and discontinued products."""
    return indexes.compute_chained_index(*_read_history_and_catalog(spark, data_dir))


def year_on_year_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual inflation and counts of price increases and decreases, by retailer, by department and overall."""
    return indexes.compute_annual_inflation(*_read_history_and_catalog(spark, data_dir))


def multilateral_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's GEKS-Jevons index, which avoids the chain drift caused by promotions."""
    return indexes.compute_geks_index(read_table(spark, data_dir, "price_history"))


def time_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's weekly time-product dummy index over all products, including short-lived ones."""
    return indexes.compute_time_product_dummy_index(
        read_table(spark, data_dir, "price_history")
    )


def top_price_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the largest price increases and decreases per retailer and month."""
    return reports.rank_price_changes(
        *_read_history_and_catalog(spark, data_dir), places
    )


def cheapest_per_unit(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank currently listed products by lowest unit price per department and unit, across all retailers."""
    return reports.rank_lowest_unit_prices(
        *_read_history_and_catalog(spark, data_dir), places
    )


def dashboard_price_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write assortment size, availability and price level by retailer, department and month as the view `price_cube`."""
    cube = reports.price_cube(*_read_history_and_catalog(spark, data_dir))
    table = write_table(cube, f"{resolve_output_folder(spark, target)}/price_cube")
    table.register("price_cube")
    return table.read()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper price quantiles by retailer, department and month."""
    return reports.compute_price_quantiles(*_read_history_and_catalog(spark, data_dir))


def approx_range_size(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `weekly_sketches` and use them to estimate each retailer's distinct products per week, quarter and overall."""
    sketches = reports.build_weekly_product_sketches(
        read_table(spark, data_dir, "price_history")
    )
    return reports.estimate_distinct_products(
        write_table(
            sketches, f"{resolve_output_folder(spark, target)}/weekly_sketches"
        ).read()
    )
