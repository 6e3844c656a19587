"""Split the text of an uploaded CSV file into records and fields.

`from_csv` parses a single record and pads or truncates it to fit a schema, so it can neither find record
boundaries around quoted newlines nor detect records with missing fields. These regexes handle both, each
in a single pass without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f'(?:"{_QUOTED}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = f'(?:"{_QUOTED}"|(?!")){_UNQUOTED}'


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, preserving quotes and dropping empty lines and any leading byte-order mark."""
    record_pattern = rf"(?:^\ufeff)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into fields and unquote them. Text after a closing quote stays in the same field."""
    quoted_pattern = f'^"({_QUOTED})"'

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_replace(field, quoted_pattern, ""))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1),
        unquote,
    )


def has_closed_quotes(record: Column) -> Column:
    """Return whether every quoted field in the record has a closing quote."""
    return record.rlike(rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
