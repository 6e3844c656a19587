"""Retailer specs: one configuration row defines how a retailer's pages are parsed, so adding one needs no code."""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions.markup import Selector
from trolleyline.sources.tables import SCHEMAS, read_table

_SPEC_CHOICES = {
    "assembly": ("zip", "tile"),
    "count_rule": ("first_digits", "last_whole"),
    "on_error": ("fail", "skip"),
}
_SELECTOR_CHOICES = {
    "match_kind": ("exact", "token", "contains"),
    "spacing": ("keep", "trim", "collapse"),
}


@dataclass(frozen=True)
class RetailerSpec:
    """Configuration for one retailer's category pages: their URLs, count parsing and record extraction.

    With assembly `tile`, every element matching `tile_sel` is a product; with `zip`, the page-wide lists of
    names, prices and weights are paired by position. `on_error` controls whether a category that cannot
    be opened fails the run or is skipped.
    """

    retailer: str
    url_template: str
    assembly: str
    paged: bool
    count_rule: str
    on_error: str
    tile_sel: Selector | None
    name_sel: Selector
    price_sel: Selector
    weight_sel: Selector | None
    count_sel: Selector

    def selectors(self) -> dict[str, Selector]:
        """Return the configured selectors, keyed by role."""
        roles = ("tile", "name", "price", "weight", "count")
        return {
            role: selector
            for role in roles
            if (selector := getattr(self, f"{role}_sel"))
        }

    def faults(self) -> Iterator[str]:
        """Yield a message for each validation error in the spec."""
        for setting, choices in _SPEC_CHOICES.items():
            if getattr(self, setting) not in choices:
                yield f"{setting} must be one of {choices}"
        for placeholder in ("{category}", "{page}") if self.paged else ("{category}",):
            if placeholder not in (self.url_template or ""):
                yield f"url_template lacks {placeholder}"
        selectors = self.selectors()
        for role in (
            "name",
            "price",
            "count",
            *(["tile"] if self.assembly == "tile" else []),
        ):
            if role not in selectors:
                yield f"{role}_sel is missing"
        for role, selector in selectors.items():
            if not selector.tag or selector.class_value is None:
                yield f"{role}_sel needs a tag and a class_value"
            for setting, choices in _SELECTOR_CHOICES.items():
                if getattr(selector, setting) not in choices:
                    yield f"{role}_sel.{setting} must be one of {choices}"


class Specs:
    """The validated specs for a run. All validation errors are reported together, before any page is read."""

    def __init__(self, specs: Iterable[RetailerSpec]):
        specs = list(specs)
        self.by_retailer = {spec.retailer: spec for spec in specs}
        errors = [
            f"{spec.retailer}: {error}" for spec in specs for error in spec.faults()
        ]
        if len(self.by_retailer) < len(specs):
            errors.append("a retailer has more than one spec")
        if errors:
            raise ValueError("Invalid retailer specs: " + "; ".join(errors))

    def __iter__(self) -> Iterator[RetailerSpec]:
        return iter(self.by_retailer.values())

    @classmethod
    def from_table(cls, df: DataFrame) -> "Specs":
        """Load specs from a `retailer_specs` DataFrame. It is hand-maintained configuration, so safe to collect."""
        rows = (row.asDict(recursive=True) for row in df.collect())
        return cls(
            RetailerSpec(
                **{
                    name: Selector(**value) if isinstance(value, dict) else value
                    for name, value in row.items()
                }
            )
            for row in rows
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a `spec` struct column for each row's retailer (null if unknown), using a map lookup instead of a join."""
        specs_json = json.dumps(
            {retailer: asdict(spec) for retailer, spec in self.by_retailer.items()}
        )
        lookup = F.from_json(
            F.lit(specs_json), f"map<string, struct<{SCHEMAS['retailer_specs']}>>"
        )
        return df.withColumn("spec", F.try_element_at(lookup, "retailer"))


def read_specs(
    spark: SparkSession, data_dir: str, retailers: Sequence[str] | None = None
) -> Specs:
    """Read and validate the specs for the given retailers, or for all retailers by default."""
    specs_df = read_table(spark, data_dir, "retailer_specs")
    return Specs.from_table(
        specs_df
        if retailers is None
        else specs_df.filter(F.col("retailer").isin(*retailers))
    )
