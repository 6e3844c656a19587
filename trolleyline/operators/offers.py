"""Decide which candidate runs may replace a day's live run, so that an incomplete rerun does not overwrite good data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum share of the live run's categories that may be missing from its replacement.
MAX_LOST_SHARE = 0.1

_RETAILER_DAY_KEY = ["retailer", "scrape_date"]


def evaluate_candidate_runs(
    candidates: DataFrame, live: DataFrame, max_lost_share: float = MAX_LOST_SHARE
) -> DataFrame:
    """Evaluate candidate runs in `run_at` order, returning each one's `outcome` and the run that is live afterwards.

    Both inputs hold `records` counts per run and category, and `live` has at most one run per day. A candidate that
    is older than the live run or lacks too many of its categories is held with a `reason` and does not affect later ones.

    Each outcome depends on the previous ones. To evaluate a day in a single pass, its categories are aggregated to
    one count per combination of runs that contain them, and the candidates are folded using those few counts.
    """
    run_categories = candidates.withColumn("is_live", F.lit(False)).unionByName(
        live.withColumn("is_live", F.lit(True))
    )
    overlaps = (
        run_categories.groupBy(*_RETAILER_DAY_KEY, "category")
        .agg(F.expr("sort_array(collect_set(run_at)) AS runs"))
        .groupBy(*_RETAILER_DAY_KEY, "runs")
        .agg(F.expr("count(*) AS shared"))
        .groupBy(*_RETAILER_DAY_KEY)
        .agg(F.expr("collect_list(struct(runs, shared)) AS overlaps"))
    )
    daily_runs = (
        run_categories.groupBy(*_RETAILER_DAY_KEY, "run_at", "is_live")
        .agg(
            F.expr(
                "struct(run_at, sum(records) AS records, count(*) AS categories) AS run"
            )
        )
        .groupBy(*_RETAILER_DAY_KEY)
        .agg(
            F.expr("max(run) FILTER (WHERE is_live) AS first"),
            F.expr(
                "sort_array(collect_list(run) FILTER (WHERE NOT is_live)) AS offers"
            ),
        )
    )

    def lost_count_sql(live_run: str, candidate: str) -> str:
        is_lost = f"array_contains(overlap.runs, {live_run}.run_at) AND NOT array_contains(overlap.runs, {candidate}.run_at)"
        return f"aggregate(overlaps, 0L, (total, overlap) -> total + if({is_lost}, overlap.shared, 0))"

    def hold_reason_sql(live_run: str, candidate: str) -> str:
        max_lost = f"{live_run}.categories * {max_lost_share:f}"
        return f"""CASE WHEN {candidate}.run_at < {live_run}.run_at THEN 'older_than_live'
                        WHEN {lost_count_sql(live_run, candidate)} > {max_lost} THEN 'lost_categories' END"""

    current_live = "element_at(so_far, -1)"
    fold_step = f"(so_far, offer) -> array_append(so_far, if({hold_reason_sql(current_live, 'offer')} IS NULL, offer, {current_live}))"
    return (
        daily_runs.join(overlaps, _RETAILER_DAY_KEY)
        .selectExpr("*", f"aggregate(offers, array(first), {fold_step}) AS lives")
        .selectExpr("*", "posexplode(offers) AS (turn, run)")
        .selectExpr(
            *_RETAILER_DAY_KEY,
            "run.*",
            f"{lost_count_sql('lives[turn]', 'run')} AS lost_categories",
            f"{hold_reason_sql('lives[turn]', 'run')} AS reason",
            "if(lives[turn] IS NULL, 'created', if(reason IS NULL, 'replaced', 'held')) AS outcome",
            "lives[turn + 1].run_at AS live_run_at",
        )
    )
