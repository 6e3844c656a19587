"""Price parsing: a basic parser used in cleaning, and an extended one that handles offers and pence."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trolleyline.functions.text import SPACE

DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
AMOUNT = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"

# Supported price formats, matched after whitespace is removed and ignoring ASCII case.
PRICE_FORMATS = {
    "pounds": f"(?:now)?£?{AMOUNT}(?:each)?",
    "pence": "[0-9]++p",
    "missing": "(?:n/a)?",
    "out_of_stock": "outofstock",
    "multibuy": f"0*+[1-9][0-9]*+for£{AMOUNT}",
    "per_kg": f"£{AMOUNT}/kg",
}

# SQL predicate for a finite, positive `price`. This also excludes NaN, which Spark orders above infinity.
HAS_VALID_PRICE = "(price > 0 AND price < double('Infinity'))"


def plain_price(text: Column | str) -> Column:
    """Parse a finite decimal, ignoring pound signs and surrounding whitespace. Return null if invalid."""
    number = F.regexp_extract(
        F.replace(text, F.lit("£")), rf"^{SPACE}*+({DECIMAL}){SPACE}*+\z", 1
    ).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def price_per_unit(price: Column, quantity: Column) -> Column:
    """Divide price by quantity. A zero quantity gives signed infinity, or null if the price is also zero."""
    return F.when(quantity != 0, price / quantity).when(
        (quantity == 0) & (price != 0), price * math.inf
    )


def compact_price(text: Column | str) -> Column:
    """Remove all whitespace, treating null as empty, to prepare text for `price_form` and `parse_pack_price`."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def price_form(compact_text: Column) -> Column:
    """Return the name of the format in `PRICE_FORMATS` that matches the whole text, or `unreadable`."""
    matches = [
        F.when(compact_text.rlike(rf"(?i)^{pattern}\z"), name)
        for name, pattern in PRICE_FORMATS.items()
    ]
    return F.coalesce(*matches, F.lit("unreadable"))


def parse_pack_price(compact_text: Column, price_format: Column) -> Column:
    """Return the price of one pack in pounds, or null for formats that have no pack price."""

    def parse_number(text: Column) -> Column:
        return F.regexp_replace(text, "[^0-9.]+", "").try_cast("double")

    n_packs, total = (
        parse_number(F.substring_index(compact_text, "£", side)) for side in (1, -1)
    )
    return (
        F.when(price_format == "pounds", total)
        .when(price_format == "pence", total / 100)
        .when(price_format == "multibuy", F.try_divide(total, n_packs))
    )
