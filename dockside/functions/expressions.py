"""Building blocks for Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert each expression to a Column aliased to its keyword, for `groupBy` and `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def quoted(*texts: str) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in texts)
    return comma_separated(f"'{text}'" for text in escaped)


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
