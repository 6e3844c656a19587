"""Build page URLs from a category and page number, and extract those values from URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trolleyline.functions.text import SPACE

# Use regexes instead of `parse_url`: retailer URLs contain characters that a strict URI parser rejects.
_VALID_URL_PREFIX = rf"^(?=[^{SPACE}]*+\z)https?://"
_SECOND_SEGMENT = _VALID_URL_PREFIX + "[^/?#]*+/[^/?#]*+/([^/?#]++)"
_QUERY = _VALID_URL_PREFIX + r"[^?#]*+\?([^#]*+)"
_PAGE_PARAMETER = r"(?:^|&)page(?:=([0-9]{1,9})|=[^&]*+)?(?:&|\z)"


def extract_url_category(url: Column | str) -> Column:
    """Return the second path segment without decoding it, or null if it is missing or the URL is invalid."""
    return F.nullif(F.regexp_extract(url, _SECOND_SEGMENT, 1), F.lit(""))


def extract_url_page_no(url: Column | str) -> Column:
    """Return the first `page` query parameter if it is one to nine digits, otherwise 1."""
    digits = F.regexp_extract(F.regexp_extract(url, _QUERY, 1), _PAGE_PARAMETER, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(1))


def build_page_url(
    template: Column | str, category: Column | str, page_no: Column
) -> Column:
    """Substitute `{page}` and `{category}` in the template. The category is not URL-encoded."""
    return F.replace(
        F.replace(template, F.lit("{page}"), page_no.cast("string")),
        F.lit("{category}"),
        category,
    )
