"""Selectors as predicates on a table of elements, so they can be evaluated without reparsing the HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trolleyline.functions.text import collapse


def selector_matches(selector: Column, tag: Column, class_attr: Column) -> Column:
    """Return whether an element matches a `retailer_specs` selector struct. A null selector gives false."""
    match_kind = selector["match_kind"]
    class_value = selector["class_value"]
    normalised_class = collapse(class_attr)
    class_matches = (
        F.when(match_kind == "exact", normalised_class == collapse(class_value))
        .when(
            match_kind == "token",
            F.array_contains(
                F.array_remove(F.split(normalised_class, " "), ""), class_value
            ),
        )
        .otherwise(F.contains(class_attr, class_value))
    )
    return F.coalesce((tag == F.lower(selector["tag"])) & class_matches, F.lit(False))
