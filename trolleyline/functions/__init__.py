"""Column expressions for text, prices, sizes, URLs and dates, plus an HTML page parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for DataFrame methods with no `selectExpr` equivalent."""
    return [F.expr(expression) for expression in expressions]


def sql_string_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
