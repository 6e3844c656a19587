"""Parse the page and product counts shown on retailer pages. Counts longer than nine digits parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trolleyline.functions.text import first_match, trim

BRACKETED_COUNT = r"\(([0-9]++)\)"


def _parse_count(digits: Column) -> Column:
    return first_match(digits, r"^[0-9]{1,9}\z").cast("int")


def parse_first_count(text: Column | str) -> Column:
    """The first run of digits: "2,400 products" gives 2."""
    return _parse_count(F.regexp_extract(text, "[0-9]+", 0))


def parse_grouped_count(text: Column | str) -> Column:
    """The first number with its thousands separators: "2,400 products" gives 2400."""
    return _parse_count(
        F.replace(F.regexp_extract(text, "[0-9]++(?:,[0-9]{3})*+", 0), F.lit(","))
    )


def parse_digits_only_count(text: Column | str) -> Column:
    """Parse the trimmed text as an integer, or return null unless it contains only digits."""
    return _parse_count(trim(text))


def parse_last_bracketed_count(text: Column | str) -> Column:
    """Parse the last number in parentheses: "Soup (12)" returns 12."""
    return _parse_count(
        F.try_element_at(
            F.regexp_extract_all(text, F.lit(BRACKETED_COUNT), 1), F.lit(-1)
        )
    )
