"""Streaming price alerts and tracking of late-arriving sightings.

Sightings are ordered by `landed_at`, then `sighting_id`. A sighting with a valid price is accepted if its date is
later than that of every earlier arrival for the same product. The first price for each day therefore wins, and a
sighting with an older date is late. The state holds each product's last accepted date and price, and a batch only
touches the state of the products it contains.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.dates import utc_date
from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.operators.alerts import ALERT_THRESHOLD, price_changed_by
from trolleyline.operators.history import PRODUCT_KEY, PRODUCT_DAY_KEY
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.sources.tables import SCHEMAS
from trolleyline.streaming.batches import BatchLog, Landing, landed, run_batches
from trolleyline.streaming.state import KeyedState
from trolleyline.workspace import run_concurrently, materialize

LAST_PRICES_SCHEMA = (
    "retailer string, product_id bigint, scrape_date date, price double"
)
ARRIVAL_ORDER = "landed_at, sighting_id, price, scrape_date"
SIGHTING_STATUSES = ("accepted", "repeated", "late", "unpriced")

# A product with more sightings than this in a batch is a hot key, whose rows are spread across tasks to avoid skew.
# Only the most frequent products are candidates; no other product exceeds 1 / MAX_HOT_KEYS of the batch.
HOT_KEY_SIGHTINGS_THRESHOLD = 500
MAX_HOT_KEYS = 1_000
# Approximate limit on the sightings sorted per task, so the sort fits in memory regardless of batch size.
SIGHTINGS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Arrivals:
    """A batch's priced sightings, classified against each product's last accepted date and price.

    `days` holds the sightings whose date differs from the last accepted one, with `previous_date` and `previous_price`.
    `promoted` lists the hot keys as (product ID, first arrival, last arrival), with times in epoch seconds. For hot
    keys, `days` holds only the first arrival per date.
    """

    priced: DataFrame
    days: DataFrame
    promoted: list[tuple[int, int, int]]

    @classmethod
    def of(
        cls, sightings: DataFrame, last_prices: DataFrame, changes_only: bool = False
    ) -> "Arrivals":
        """Classify each product's sightings in arrival order, using one shuffle and one sort.

        Most accepted sightings leave the price unchanged; callers that do not count them can set `changes_only` to
        filter them out.
        """
        priced = sightings.filter(HAS_VALID_PRICE)
        hot_keys, n_non_hot_rows = _find_hot_keys(priced)
        is_hot_key = _is_hot_key(hot_keys)
        first_arrivals = (
            priced.filter(is_hot_key)
            .groupBy(*PRODUCT_DAY_KEY)
            .agg(F.expr(f"min(struct({ARRIVAL_ORDER})) AS first"))
        )
        # State rows get a null arrival timestamp, so they sort before every row in the batch.
        state_rows = last_prices.selectExpr(
            "*", "timestamp(NULL) AS landed_at", "bigint(NULL) AS sighting_id"
        )

        combined = (
            priced.filter(~is_hot_key)
            .unionByName(first_arrivals.select(*PRODUCT_KEY, "first.*"))
            .unionByName(state_rows)
        )
        n_partitions = math.ceil(n_non_hot_rows / SIGHTINGS_PER_TASK)
        if n_partitions > int(
            combined.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            combined = combined.repartition(n_partitions, *PRODUCT_KEY)

        window_prefix = f"PARTITION BY retailer, product_id ORDER BY {ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        last_accepted_price = "last(if(is_accepted, price, NULL), true)"
        days = (
            combined.selectExpr(
                "*",
                f"max(scrape_date) OVER ({window_prefix} 1 PRECEDING) AS previous_date",
                f"scrape_date = max(scrape_date) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS is_newest",
            )
            .filter("previous_date IS NULL OR scrape_date != previous_date")
            .selectExpr(
                "*",
                "previous_date IS NULL OR scrape_date > previous_date AS is_accepted",
            )
            .selectExpr(
                "*",
                f"{last_accepted_price} OVER ({window_prefix} 1 PRECEDING) AS previous_price",
            )
        )
        if changes_only:
            days = days.filter(
                F.expr("price != previous_price OR is_newest OR NOT is_accepted")
                | is_hot_key
            )
        return cls(priced, materialize(days), hot_keys)

    def new_last_prices(self) -> DataFrame:
        """Return the latest date and price of each product whose date advanced in this batch."""
        return self.days.filter("is_newest AND landed_at IS NOT NULL").select(
            *PRODUCT_DAY_KEY, "price"
        )

    def accepted(self) -> DataFrame:
        """Return the accepted sightings, each with the previously accepted date and price."""
        return self.days.filter("is_accepted AND landed_at IS NOT NULL").select(
            *PRODUCT_DAY_KEY,
            "landed_at",
            "sighting_id",
            "price",
            "previous_date",
            "previous_price",
        )

    def late(self) -> DataFrame:
        """Return sightings that arrived after one with a later date, including redeliveries, with `days_behind`."""
        columns = [
            *self.priced.columns,
            "datediff(previous_date, scrape_date) AS days_behind",
        ]
        late = self.days.filter(
            ~F.col("is_accepted") & ~_is_hot_key(self.promoted)
        ).selectExpr(*columns)
        return (
            late.union(self._late_of_promoted().selectExpr(*columns))
            if self.promoted
            else late
        )

    def lateness(self) -> DataFrame:
        """Return distinct late sightings with a `deliveries` count and `days_behind` the latest date on arrival."""
        late = self.late()
        return late.groupBy(*late.columns).agg(F.expr("count(*) AS deliveries"))

    def _late_of_promoted(self) -> DataFrame:
        """Find late sightings of hot keys by range-joining to each accepted date's validity interval, binned by day."""
        is_hot_key = _is_hot_key(self.promoted)
        min_seconds = min(row[1] for row in self.promoted)
        max_seconds = max(row[2] for row in self.promoted)

        def epoch_day_sql(timestamp_col: str, default_seconds: int) -> str:
            return f"nvl(unix_seconds({timestamp_col}), {default_seconds}L) DIV 86400"

        next_arrival = f"lead(struct({ARRIVAL_ORDER})) OVER (PARTITION BY retailer, product_id ORDER BY scrape_date)"
        end_day = f"if(until IS NULL, {max_seconds}L DIV 86400, {epoch_day_sql('until.landed_at', min_seconds)})"
        validity_intervals = (
            self.days.filter(F.col("is_accepted") & is_hot_key)
            .selectExpr(
                *PRODUCT_KEY,
                f"struct({ARRIVAL_ORDER}) AS since",
                f"{next_arrival} AS until",
            )
            .selectExpr(
                "*",
                f"explode(sequence({epoch_day_sql('since.landed_at', min_seconds)}, {end_day})) AS landed_day",
            )
        )
        return (
            self.priced.filter(is_hot_key)
            .selectExpr("*", f"{epoch_day_sql('landed_at', min_seconds)} AS landed_day")
            .join(broadcast_if_small(validity_intervals), [*PRODUCT_KEY, "landed_day"])
            .filter("scrape_date < since.scrape_date")
            .filter(
                f"struct({ARRIVAL_ORDER}) > since AND (until IS NULL OR struct({ARRIVAL_ORDER}) < until)"
            )
            .selectExpr("*", "since.scrape_date AS previous_date")
        )


def _find_hot_keys(priced: DataFrame) -> tuple[list[tuple[int, int, int]], int]:
    """Return hot product IDs with their first and last arrival in epoch seconds, and the count of all other rows.

    Only candidates from a frequent-items sketch are counted individually. In a large catalog each task sees a product
    just a few times, so counting every product would shuffle about as many rows as the batch contains.
    """
    (candidates,) = (
        priced.filter("product_id IS NOT NULL")
        .freqItems(["product_id"], 1 / MAX_HOT_KEYS)
        .first()
    )
    candidate_id = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    arrival_seconds = "nvl(unix_seconds(landed_at), 0)"
    counts = (
        priced.groupBy(candidate_id)
        .agg(*exprs("count(*)", f"min({arrival_seconds})", f"max({arrival_seconds})"))
        .collect()
    )
    hot_keys, n_non_hot_rows = [], 0
    for product_id, n_rows, min_seconds, max_seconds in counts:
        if product_id is not None and n_rows > HOT_KEY_SIGHTINGS_THRESHOLD:
            hot_keys.append((product_id, min_seconds, max_seconds))
        else:
            n_non_hot_rows += n_rows
    return hot_keys, n_non_hot_rows


def _is_hot_key(hot_keys: list[tuple[int, int, int]]) -> Column:
    return F.col("product_id").isNotNull() & F.col("product_id").isin(
        [row[0] for row in hot_keys]
    )


def raise_alerts(
    spark: SparkSession,
    landing: Landing | str,
    target: str,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Append new price alerts to `outbox` and late-sighting counts per retailer to `dropped`; return the outbox."""
    state = KeyedState(spark, f"{target}/last_prices", LAST_PRICES_SCHEMA, PRODUCT_KEY)
    dropped_log = BatchLog(spark, f"{target}/dropped", "retailer string, late bigint")
    outbox = BatchLog(
        spark,
        f"{target}/outbox",
        "retailer string, product_id bigint, scrape_date date, sighting_id bigint, price double, previous_date date, "
        "previous_price double, relative_change double",
    )

    def process_batch(sightings: DataFrame, batch_id: int) -> None:
        arrivals = Arrivals.of(
            sightings,
            state.before(batch_id, sightings.filter(HAS_VALID_PRICE)),
            changes_only=True,
        )
        alerts = arrivals.accepted().filter(price_changed_by(threshold))
        run_concurrently(
            spark,
            lambda: outbox.add(
                alerts.selectExpr("*", "price / previous_price - 1 AS relative_change"),
                batch_id,
            ),
            lambda: dropped_log.add(
                arrivals.late().groupBy("retailer").agg(F.expr("count(*) AS late")),
                batch_id,
            ),
            lambda: state.save(batch_id, arrivals.new_last_prices()),
        )

    run_batches(landed(spark, landing, "price_history"), target, process_batch)
    return outbox.read()


def tally_verdicts(
    spark: SparkSession, landing: Landing | str, target: str
) -> DataFrame:
    """Append late sightings to `late` and batch counts to `counts`; return status counts by retailer and arrival date."""
    state = KeyedState(spark, f"{target}/last_prices", LAST_PRICES_SCHEMA, PRODUCT_KEY)
    late_log = BatchLog(
        spark,
        f"{target}/late",
        f"{SCHEMAS['price_history']}, deliveries bigint, days_behind int",
    )
    counts_log = BatchLog(
        spark,
        f"{target}/counts",
        "retailer string, landed_date date, priced bigint, unpriced bigint, accepted bigint",
    )

    def aggregate_by_day(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.groupBy("retailer", utc_date("landed_at").alias("landed_date")).agg(
            *exprs(*aggregates)
        )

    def process_batch(sightings: DataFrame, batch_id: int) -> None:
        arrivals = Arrivals.of(
            sightings, state.before(batch_id, sightings.filter(HAS_VALID_PRICE))
        )
        arrival_counts = aggregate_by_day(
            sightings,
            f"count_if({HAS_VALID_PRICE}) AS priced",
            f"count_if({HAS_VALID_PRICE} IS NOT TRUE) AS unpriced",
        )
        accepted_counts = aggregate_by_day(arrivals.accepted(), "count(*) AS accepted")
        run_concurrently(
            spark,
            lambda: late_log.add(arrivals.lateness(), batch_id),
            lambda: counts_log.add(
                arrival_counts.unionByName(accepted_counts, allowMissingColumns=True),
                batch_id,
            ),
            lambda: state.save(batch_id, arrivals.new_last_prices()),
        )

    run_batches(landed(spark, landing, "price_history"), target, process_batch)
    return (
        aggregate_by_day(
            late_log.read(),
            "sum(deliveries) AS late",
            "max(days_behind) AS days_behind",
        )
        .unionByName(counts_log.read(), allowMissingColumns=True)
        .fillna(0, ["priced", "unpriced", "accepted", "late"])
        .selectExpr("*", "priced - accepted - late AS repeated")
        .groupBy("retailer", "landed_date")
        .agg(
            *exprs(
                *(f"sum({status}) AS {status}" for status in SIGHTING_STATUSES),
                "max(days_behind) AS max_days_behind",
            )
        )
    )
