"""Unicode-aware whitespace and word functions. Spark's built-in `trim` only removes the ASCII space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, and the equivalent Java regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Placeholder values in scraped records for fields that were missing from the page.
NOT_AVAILABLE = "N/A"
OUT_OF_STOCK = "Out of Stock"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_end(text: Column | str) -> Column:
    """Remove trailing whitespace."""
    return F.regexp_replace(text, rf"(?<!{SPACE}){SPACE}++\z", "")


def collapse(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, SPACE + "+", " "))


def normalise_whitespace(text: Column, spacing: Column) -> Column:
    """Apply a selector's spacing rule: `keep`, `trim` or `collapse`."""
    return (
        F.when(spacing == "collapse", collapse(text))
        .when(spacing == "trim", trim(text))
        .otherwise(text)
    )


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of the pattern, or null if there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def is_missing(trimmed_text: Column | str) -> Column:
    """Return whether an already trimmed field is null, empty or the `NOT_AVAILABLE` placeholder."""
    return F.coalesce(trimmed_text, F.lit("")).isin("", NOT_AVAILABLE)


def composed(text: Column | str) -> Column:
    """Normalise the text to Unicode NFC, treating null as empty. Uses the ICU library bundled with Spark."""
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.reflect(
        normalizer, F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False)
    )


def sorted_distinct_words(
    text: Column | str, word_pattern: str = r"[\p{L}\p{Nd}]+"
) -> Column:
    """Return the distinct lowercased words of the text, sorted by code point."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(word_pattern), 0))
    )


def trigram_set(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points) of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def first_word(text: Column | str) -> Column:
    """Return the first sequence of letters, or null if there is none."""
    return first_match(text, r"\p{L}+")
