"""Pack size parsing: a basic parser used in cleaning, and an extended one that converts units."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from trolleyline.functions.prices import AMOUNT
from trolleyline.functions.text import SPACE, first_match

# Maps each unit, as retailers write it, to its base unit and conversion factor.
UNITS = {
    "g": ("g", 1),
    "kg": ("g", 1000),
    "ml": ("ml", 1),
    "cl": ("ml", 10),
    "l": ("ml", 1000),
    "litre": ("ml", 1000),
    "litres": ("ml", 1000),
    "pack": ("item", 1),
    "pk": ("item", 1),
    "per pack": ("item", 1),
}

# Matches a size expression such as "6 x 330ml". The capture groups are the multiplier, number and unit.
SIZE = rf"(?<![0-9])(?:([0-9]++){SPACE}*+[xX×]{SPACE}*+)?({AMOUNT}){SPACE}*+(?i:({'|'.join(UNITS)}))(?!\p{{L}})"


def plain_unit(weight: Column | str) -> Column:
    """Extract the first sequence of ASCII letters that ends a word: "6x330ml" gives ml."""
    return first_match(weight, r"(?<![a-zA-Z])[a-zA-Z]++(?![\p{L}\p{N}_])")


def plain_quantity(weight: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as a number: "1.5L" gives 1."""
    return first_match(weight, "[0-9]+").cast("double")


def name_before_digits(name: Column | str) -> Column:
    """Return the product name up to its first digit, where the size usually starts, or null if that is empty."""
    return first_match(name, r"^\P{Nd}++")


def extract_size_multiplier(size: Column | str) -> Column:
    """Extract a size expression's multiplier as a string, defaulting to "1"."""
    return F.regexp_replace(F.regexp_extract(size, SIZE, 1), r"^\z", "1")


def extract_size_number(size: Column | str) -> Column:
    """Extract a size expression's number as a double."""
    return F.replace(F.regexp_extract(size, SIZE, 2), F.lit(",")).try_cast("double")


def size_unit(size: Column | str) -> Column:
    """Look up a size expression's unit and return a struct of `base_unit` and `factor`."""
    entries = (
        f"'{unit}', struct('{base}' AS base_unit, {factor} AS factor)"
        for unit, (base, factor) in UNITS.items()
    )
    unit = F.translate(
        F.regexp_extract(size, SIZE, 3), ascii_uppercase, ascii_lowercase
    )
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), unit)
